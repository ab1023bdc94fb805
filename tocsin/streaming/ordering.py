"""In-order delivery of rows to an order-dependent step, regardless of file and batch boundaries.

Backlog files are unordered, so their batches are first buffered to storage. The complete backlog is then split
into ranges of bounded size, which the step processes sequentially; after a failure it resumes from the first
incomplete range. Live batches go directly to the step.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from tocsin.folders import Folder, PublishedFolder
from tocsin.session import MAX_BATCH_ROWS_SETTING, get_int_setting
from tocsin.sinks.tables import AppendTable, VersionedTable

Step = Callable[[DataFrame, int], None]

# The batch id passed to the step is the stream's batch id * _MAX_RANGES + the range id.
_MAX_RANGES = 100_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchExtent:
    """A batch's row count and the high-water mark of its ordering column, which is None until there is a value."""

    rows: int
    position: int | None

    @staticmethod
    def aggregates(order: Column) -> list[Column]:
        return [count("*").alias("rows"), F.max(order).alias("position")]


ExtentStep = Callable[[DataFrame, int, BatchExtent | None], None]


class OrderedFeed:
    """Calls ``step`` with batches ascending by the integer column ``order``, and checkpoints progress in ``folder``.

    Backlog metrics are collected on write. The step receives a ``BatchExtent`` if they determine it, otherwise None.
    """

    def __init__(
        self, folder: Folder, schema: StructType, order: Column, step: ExtentStep
    ) -> None:
        self._folder = folder
        self._schema = schema
        self._order = order
        self._step = step
        self._written: list[PublishedFolder] = []
        self._extents: dict[int, BatchExtent] = {}
        self._live_mark: PublishedFolder | None = None

    def pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        """Mark a batch as live and forward it to the step."""
        previous_marker, self._live_mark = self._live_mark, None
        if not (
            marker := PublishedFolder(
                self._folder.spark, f"{self._folder.path}/live={batch_id}"
            )
        ).exists():
            marker.create()
            self._live_mark = marker
        if previous_marker:
            previous_marker.retire()
        self._step(batch_df, batch_id * _MAX_RANGES, None)

    def hold(self, batch_df: DataFrame, batch_id: int) -> None:
        """Buffer a backlog batch. A replayed live batch must keep its id, so it is forwarded immediately."""
        if self._folder.child(f"live={batch_id}").exists():
            self.pass_on(batch_df, batch_id)
        elif not self._folder.child(f"held={batch_id}").exists():
            observation = Observation()
            writer = batch_df.observe(
                observation, *BatchExtent.aggregates(self._order)
            ).write.format("parquet")
            self._written.append(self._folder.publish(f"held={batch_id}", writer))
            self._extents[batch_id] = BatchExtent(**observation.get)

    def release(self) -> None:
        """Flush the buffered batches to the step. The backlog is sealed first so that a retry sees the same ranges."""
        buffered_ids, released_id = self._folder.numbers("held"), max(
            self._folder.numbers("released"), default=-1
        )
        if buffered_ids and buffered_ids[-1] > released_id:
            self._folder.child(f"sealed={buffered_ids[-1]}").create()
        for sealed_id in (
            batch_id
            for batch_id in self._folder.numbers("sealed")
            if batch_id > released_id
        ):
            batch_ids = [
                batch_id
                for batch_id in buffered_ids
                if released_id < batch_id <= sealed_id
            ]
            markers = self._folder.child(f"sealed={sealed_id}")
            completed_ranges = set(markers.numbers("range"))
            for range_id, df, extent in self._ranges(
                batch_ids, sealed_id, may_cut=not markers.child("uncut").exists()
            ):
                if range_id not in completed_ranges:
                    self._step(df, sealed_id * _MAX_RANGES + range_id, extent)
                    markers.child(f"range={range_id}").create()
            self._folder.child(f"released={sealed_id}").create()
            released_id = sealed_id
        while self._written:
            self._written.pop().retire()

    def _read(self, *names: str) -> DataFrame:
        return self._folder.spark.read.schema(self._schema).parquet(
            *[f"{self._folder.path}/{name}" for name in names]
        )

    def _extent(self, batch_ids: list[int]) -> BatchExtent | None:
        """Return the combined extent of buffered batches, or None if an earlier run wrote any of them."""
        extents = [self._extents.pop(batch_id, None) for batch_id in batch_ids]
        if None in extents:
            return None
        positions = [
            extent.position for extent in extents if extent.position is not None
        ]
        return BatchExtent(
            sum(extent.rows for extent in extents), max(positions, default=None)
        )

    def _ranges(
        self, batch_ids: list[int], sealed_id: int, may_cut: bool
    ) -> Iterator[tuple[int, DataFrame, BatchExtent | None]]:
        name = f"sorted={sealed_id}"
        spark = self._folder.spark
        if not self._folder.child(name).exists():
            backlog_df = self._read(*[f"held={batch_id}" for batch_id in batch_ids])
            extent = self._extent(batch_ids)
            row_count = extent.rows if extent else backlog_df.count()
            num_ranges = min(
                math.ceil(row_count / get_int_setting(spark, MAX_BATCH_ROWS_SETTING)),
                _MAX_RANGES,
            )
            if num_ranges <= 1 or not may_cut:
                self._folder.child(f"sealed={sealed_id}/uncut").create()
                yield 0, backlog_df, extent
                return
            partitions_per_range = math.ceil(len(backlog_df.inputFiles()) / num_ranges)
            ranges_df = backlog_df.repartitionByRange(
                num_ranges * partitions_per_range, self._order
            )
            ranges_df = ranges_df.withColumn(
                "range", expr(f"spark_partition_id() div {partitions_per_range}")
            )
            self._written.append(
                self._folder.publish(
                    name, ranges_df.write.format("parquet").partitionBy("range")
                )
            )
        for range_id in self._folder.child(name).numbers("range"):
            yield range_id, self._read(f"{name}/range={range_id}"), None


def as_extent_step(step: Step) -> ExtentStep:
    """Adapt ``step`` to the ``ExtentStep`` signature, ignoring the extent."""
    return lambda batch_df, batch_id, extent: step(batch_df, batch_id)


def with_order_guard(
    step: ExtentStep,
    order: Column,
    position_table: VersionedTable,
    late_table: AppendTable,
) -> ExtentStep:
    """Wrap ``step`` to route rows below the high-water mark of earlier batches to ``late_table`` and log a warning.

    The step always receives an extent, whose position is the maximum over this and all earlier batches.
    """

    def guarded_step(
        batch_df: DataFrame, batch_id: int, extent: BatchExtent | None
    ) -> None:
        extent = extent or BatchExtent(
            *batch_df.agg(*BatchExtent.aggregates(order)).first()
        )
        state_df = position_table.before(batch_id)
        watermark = None if state_df is None else state_df.first()[0]
        if (
            watermark is not None
            and not (late_df := batch_df.filter(order < watermark)).isEmpty()
        ):
            _log.warning(
                "batch %s has rows that are out of order; they go to %s",
                batch_id,
                late_table.folder.path,
            )
            late_table.append(late_df, batch_id)
            batch_df = batch_df.filter(order >= watermark)
        position = max(
            (value for value in (extent.position, watermark) if value is not None),
            default=None,
        )
        step(batch_df, batch_id, replace(extent, position=position))
        position_table.publish(
            batch_df.sparkSession.sql("SELECT bigint(?) AS position", [position]),
            batch_id,
        )

    return guarded_step
