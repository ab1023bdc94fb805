"""A streaming job: one or more queries that share a folder and are started and stopped together.

Rules that change at runtime can only be reloaded inside ``foreachBatch``, and no stateful operator can run
downstream of that. Such a job is therefore a chain of *stages*, each a separate streaming query that reads the
table written by the previous stage.

The input available when a job starts is its *backlog*. Each stage processes all of it before the next one starts, so
no watermark advances in the meantime, and results do not depend on file order or batch size limits.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tocsin.folders import Folder
from tocsin.session import temporary_intermediates
from tocsin.sinks.delivery import Sink, open_sink
from tocsin.sinks.tables import AppendTable, UpsertTable, VersionedTable
from tocsin.streaming.ordering import (
    ExtentStep,
    OrderedFeed,
    Step,
    with_order_guard,
    as_extent_step,
)

END_OF_INPUT = 2**63 - 1
"""The sentinel batch id a stage uses to flush its remaining state when its input ends."""

_RETAINED_VERSIONS = 3
_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class Stage:
    """A streaming query. ``step`` is called with each batch and its id, and ``on_end`` when the input ends.

    If ``waits_for_timers`` is set, the stage keeps running without input until its state is empty.

    A stage with an integer ``order`` column receives its backlog in ascending ranges of that column. Late rows, whose
    value is below an earlier batch's maximum, go to the job's ``out_of_order`` table unless ``takes_late_rows`` is set.
    If ``takes_extent`` is set, the step receives the ``BatchExtent`` as a third argument, which saves it a scan.
    """

    name: str
    rows: DataFrame
    step: Step | ExtentStep
    output_mode: str = "append"
    on_end: Callable[[], None] | None = None
    waits_for_timers: bool = False
    order: Column | None = None
    takes_late_rows: bool = False
    takes_extent: bool = False


class StreamJob:
    """Runs stages and stores their checkpoints, state and tables under one folder.

    A job that is recreated on the same folder resumes where it stopped. If given, ``sink`` is an address supported
    by ``open_sink`` and replaces the main output table.
    """

    def __init__(self, spark: SparkSession, path: str, sink: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._sink = sink
        self._stages: list[Stage] = []
        self._feeds: dict[str, OrderedFeed] = {}

    def table(self, name: str, partition_by: Sequence[str] = ()) -> AppendTable:
        """Return a job table that each batch appends to."""
        return AppendTable(self.spark, f"{self.folder.path}/{name}", partition_by)

    def output(self, name: str, partition_by: Sequence[str] = ()) -> Sink:
        """Return the job's main output: the configured sink if there is one, otherwise the table ``name``."""
        if not self._sink:
            return self.table(name, partition_by)
        sink = open_sink(self.spark, self._sink, partition_by)
        if isinstance(sink, AppendTable):
            if not self.folder.numbers("job_id"):
                self.folder.child(f"job_id={uuid.uuid4().int}").create()
            sink.claim(
                self.folder.numbers("job_id")[0],
                has_run=self.folder.child("checkpoints").exists(),
            )
        return sink

    def keyed_table(self, name: str, keys: Sequence[str]) -> UpsertTable:
        """Return a job table that each batch upserts into by ``keys``."""
        return UpsertTable(self.spark, f"{self.folder.path}/{name}", keys)

    def replaced_table(self, name: str) -> VersionedTable:
        """Return a job table that each batch replaces with a new version."""
        return VersionedTable(
            self.spark, f"{self.folder.path}/{name}", keep=_RETAINED_VERSIONS
        )

    def state(self, name: str) -> VersionedTable:
        """Return an internal versioned table that holds state for the next batch."""
        return self.replaced_table(f"state/{name}")

    def add(self, stage: Stage) -> None:
        """Add a stage. Its upstream stages must be added first."""
        step = temporary_intermediates()(stage.step)
        if stage.order is not None:
            if not stage.takes_extent:
                step = as_extent_step(step)
            if not stage.takes_late_rows:
                position_table = self.state(f"{stage.name}_position")
                late_table = self.table("out_of_order")
                step = with_order_guard(step, stage.order, position_table, late_table)
            feed = OrderedFeed(
                self.folder.child(f"backlog/{stage.name}"),
                stage.rows.schema,
                stage.order,
                step,
            )
            self._feeds[stage.name], step = feed, feed.pass_on
        self._stages.append(replace(stage, step=step))

    def catch_up(self) -> None:
        """Process the available input and stop. Windows and timers stay open for the next run."""
        self._require_unfinished()
        for stage in self._stages:
            self._drain(stage)

    def finish(self) -> None:
        """Process the available input and finalize the job, closing all windows and timers."""
        for stage in self._stages:
            # A stage that has started finalizing accepts no more input, even when resuming an interrupted run.
            finish_marker = self.folder.child(f"finished/{stage.name}")
            if not finish_marker.exists():
                self._drain(stage)
            if stage.on_end:
                finish_marker.create()
                stage.on_end()

    @contextmanager
    def running(self, interval: str = "10 seconds") -> Iterator[list[StreamingQuery]]:
        """Drain the backlog, then start all stages and stop them when the context exits."""
        self._require_unfinished()
        for stage in self._stages:
            if not stage.waits_for_timers:
                self._drain(stage)
        with ExitStack() as stack:
            yield [
                stack.enter_context(self._started(stage, processingTime=interval))
                for stage in self._stages
            ]

    def follow(self, interval: str = "10 seconds") -> None:
        """Process new input until interrupted. If a stage fails, raise its error."""
        with self.running(interval) as queries:
            while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
                continue

    def _require_unfinished(self) -> None:
        if self.folder.child("finished").exists():
            raise RuntimeError(
                f"the job in {self.folder.path} has closed its windows for good; use a new folder"
            )

    def _drain(self, stage: Stage) -> None:
        if stage.waits_for_timers:
            # Run one batch at a time so that none is interrupted. The first may be a replay,
            # so its progress does not show whether input is pending.
            self._run_one_batch(stage)
            while not _is_idle(self._run_one_batch(stage)):
                time.sleep(_POLL_SECONDS)
            return
        feed = self._feeds.get(stage.name)
        with self._started(
            replace(stage, step=feed.hold) if feed else stage, availableNow=True
        ) as query:
            query.awaitTermination()
        if feed:
            feed.release()

    def _run_one_batch(self, stage: Stage) -> StreamingQueryProgress:
        with self._started(stage, once=True) as query:
            query.awaitTermination()
            return query.lastProgress

    @contextmanager
    def _started(self, stage: Stage, **trigger: object) -> Iterator[StreamingQuery]:
        writer = (
            stage.rows.writeStream.outputMode(stage.output_mode)
            .foreachBatch(stage.step)
            .trigger(**trigger)
        )
        query = writer.option(
            "checkpointLocation", f"{self.folder.path}/checkpoints/{stage.name}"
        ).start()
        try:
            yield query
        finally:
            query.stop()


def _is_idle(progress: StreamingQueryProgress) -> bool:
    """Return whether a batch had no input, ignoring rate sources, and left no state."""
    input_counts = [
        source.numInputRows
        for source in progress.sources
        if not source.description.startswith("Rate")
    ]
    return not any(input_counts) and not any(
        operator.numRowsTotal for operator in progress.stateOperators
    )
