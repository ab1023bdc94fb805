"""Skew-tolerant window functions over each key's ordered rows.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and salting would break the ordering. Instead, a
hot key with too many rows for one task is range-partitioned at sampled boundaries into consecutive *slices*, and
windows run per slice. The state a slice needs from earlier slices, a few rows or a running total, is carried over.
Results never depend on the boundaries, and without hot keys the plan is a plain window.

Computing the carry-over takes extra scans. These read only the rows of hot keys, which are materialized once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    from_json,
    get,
    greatest,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    try_subtract,
    when,
)

from tocsin.functions.values import with_pushdown_barrier, has_key_hash, key_hash
from tocsin.session import materialize, rows_per_task

SLICE = "_slice"
_UNSLICED_KEY = -1

# Together these cap the size of the sample, the boundary list and the per-slice totals, regardless of input size.
_MAX_SLICES = 2**17
_SAMPLES_PER_SLICE = 32


def _position(keys: Sequence[str], order: Sequence[str]) -> Column:
    order_fields = [col(name).alias(f"p{index}") for index, name in enumerate(order)]
    return struct(key_hash(keys).alias("key"), *order_fields)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Sorted slice start positions, each serialized as JSON, and the hashes of the hot keys they split."""

    positions: list[str]
    position_type: str
    key_hashes: list[int]

    @classmethod
    def sample(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        total: int | None,
    ) -> _SliceBoundaries | None:
        total = rows.count() if total is None else total
        slice_rows = max(
            rows_per_task(rows.sparkSession, total), math.ceil(total / _MAX_SLICES)
        )
        if total <= slice_rows:
            return None
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        sample = rows.sample(stride / slice_rows, seed=0).select(
            _position(keys, order).alias("position")
        )
        rank = row_number().over(Window.partitionBy("position.key").orderBy("position"))
        boundaries = sample.withColumn("rank", rank).filter(f"rank % {stride} = 0")
        positions, key_hashes = boundaries.selectExpr(
            "transform(sort_array(collect_list(position)), cut -> to_json(cut))",
            "collect_set(position.key)",
        ).collect()[0]
        return cls(positions, sample.dtypes[0][1], key_hashes) if positions else None

    def with_slice(self, rows: DataFrame, position: Column) -> DataFrame:
        """Add the number of boundaries at or before each row, using binary search with one constant array per level."""
        rows = rows.withColumns({"_position": position, SLICE: lit(0)})
        for power in reversed(range(len(self.positions).bit_length())):
            level_json = ",".join(self.positions[2**power - 1 :: 2 ** (power + 1)])
            boundary = get(
                from_json(lit(f"[{level_json}]"), f"array<{self.position_type}>"),
                col(SLICE),
            )
            rows = rows.withColumn(
                SLICE,
                2 * col(SLICE) + when(boundary <= col("_position"), 1).otherwise(0),
            )
        return rows.drop("_position")


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key. Methods add columns and can be chained; ``rows`` returns the result."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _cuts: _SliceBoundaries | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
        total: int | None = None,
    ) -> Sequences:
        """Order ``rows`` per key, or as a single sequence if there are no keys.

        The ``order`` columns must be numbers or timestamps that together uniquely identify a row within its key.
        Sampling boundaries scans the input, so if ``rows`` is expensive to compute, pass a cheaper DataFrame with the
        same columns and a similar distribution as ``like``. Hot keys are materialized with all their columns, so drop
        unused columns first. Pass an exact or approximate row count as ``total`` to skip the count.
        """
        boundaries = _SliceBoundaries.sample(
            rows if like is None else like, keys, order, total
        )
        return cls(rows, tuple(keys), tuple(order), boundaries).with_rows(rows)

    def with_rows(self, rows: DataFrame) -> Sequences:
        """Apply the existing slice boundaries to another DataFrame with the same key and order columns."""
        if self.is_cut:
            is_hot_key = has_key_hash(self.keys, self._cuts.key_hashes)
            hot_rows = materialize(
                self._cuts.with_slice(
                    rows.filter(is_hot_key), _position(self.keys, self.order)
                )
            )
            rows = (
                rows.filter(~is_hot_key)
                .withColumn(SLICE, lit(_UNSLICED_KEY))
                .union(hot_rows)
            )
        elif not self.keys:
            # The row count fits in one slice. An explicit partition column avoids Spark's unpartitioned-window
            # warning on every micro-batch.
            rows = rows.withColumn(SLICE, with_pushdown_barrier(lit(0)))
        return replace(self, sliced=rows)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    @property
    def is_cut(self) -> bool:
        return self._cuts is not None

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.keys, SLICE] if self.is_cut or not self.keys else list(self.keys)

    @property
    def cut_rows(self) -> DataFrame:
        """The rows of hot keys. Spark prunes the scan of all other keys because their slice id is a constant."""
        return self.sliced.filter(col(SLICE) != _UNSLICED_KEY)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Sequences:
        """Filter rows or add columns while preserving the slices."""
        return replace(self, sliced=func(self.sliced))

    def look_back(
        self, max_lag: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> Sequences:
        """Add the window columns returned by ``build_columns``, which may read at most ``max_lag`` preceding rows."""
        columns = dict(build_columns(self._window))
        if not self.is_cut or not max_lag:
            return replace(self, sliced=self.sliced.withColumns(columns))
        # Copy each slice's last rows into the slices that start within max_lag rows of them, usually just the next.
        tails = last_rows(self.cut_rows, self.slice_keys, self.order, max_lag)
        following = (
            Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(1, max_lag)
        )
        overlap = tails.withColumn(
            "_lent", array_remove(collect_set(SLICE).over(following), col(SLICE))
        )
        overlap = overlap.withColumn(SLICE, explode("_lent")).withColumn(
            "_lent", lit(True)
        )
        padded = self.sliced.withColumn("_lent", lit(False)).unionByName(overlap)
        return replace(
            self, sliced=padded.withColumns(columns).filter("NOT _lent").drop("_lent")
        )

    def running_sum(self, output_col: str, value: Column) -> Sequences:
        """Add the cumulative sum of a non-null ``value`` per key, including the current row."""
        total = F.sum(value).over(
            self._window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._across_slices(
            output_col, total, total + coalesce("_carried", lit(0)), F.sum, value
        )

    def numbered(self, output_col: str) -> Sequences:
        """Add a 1-based row number within each key."""
        return self.running_sum(output_col, lit(1))

    def chunked(self, output_col: str, size: int) -> Sequences:
        """Add a chunk number for every ``size`` consecutive rows within each slice."""
        return self.transform(
            lambda rows: rows.withColumn(
                output_col, ceil(row_number().over(self._window) / size)
            )
        )

    def sized(self, output_col: str) -> Sequences:
        """Add the total row count of each key."""
        size = F.count("*").over(
            self._window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        return self._across_slices(
            output_col,
            size,
            coalesce("_carried", size),
            F.sum,
            lit(1),
            Window.unboundedFollowing,
        )

    def running_max(
        self, output_col: str, value: Column, include_own: bool = True
    ) -> Sequences:
        """Add the cumulative maximum of ``value`` per key, including the current row if ``include_own`` is set."""
        maximum = F.max(value).over(
            self._window.rowsBetween(
                Window.unboundedPreceding, 0 if include_own else -1
            )
        )
        return self._across_slices(
            output_col, maximum, greatest(maximum, "_carried"), F.max, value
        )

    def sessions(self, output_col: str, max_gap: int) -> Sequences:
        """Sessionize rows, labelling each with a struct of the order columns of its session's first row.

        A session continues while the first order column increases by at most ``max_gap`` between consecutive rows.
        """
        time = col(self.order[0])

        def mark_session_start(window: WindowSpec) -> dict[str, Column]:
            is_same_session = try_subtract(time, lag(time).over(window)) <= max_gap
            return {
                "_opener": when(~is_same_session.eqNullSafe(True), struct(*self.order))
            }

        labelled = self.look_back(1, mark_session_start).running_max(
            output_col, col("_opener")
        )
        return labelled.transform(lambda rows: rows.drop("_opener"))

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def _across_slices(
        self,
        output_col: str,
        unsliced_expr: Column,
        sliced_expr: Column,
        aggregate: Callable[[Column], Column],
        value: Column,
        frame_end: int = -1,
    ) -> Sequences:
        """Add a column. ``sliced_expr`` may use ``_carried``, the aggregate of the key's slices up to offset ``frame_end``."""
        if not self.is_cut:
            return replace(
                self, sliced=self.sliced.withColumn(output_col, unsliced_expr)
            )
        slice_id = struct(*self.slice_keys)
        slice_window = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        totals = self.cut_rows.groupBy(*self.slice_keys).agg(
            aggregate(value).alias("_total")
        )
        carry_over = totals.select(
            slice_id.alias("_of"),
            aggregate(col("_total")).over(slice_window).alias("_carried"),
        )
        # Safe to broadcast: one row per slice of a hot key, so at most twice the number of boundaries.
        joined = self.sliced.join(broadcast(carry_over), slice_id == col("_of"), "left")
        return replace(
            self,
            sliced=joined.withColumn(output_col, sliced_expr).drop("_of", "_carried"),
        )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Keep each key's first ``count`` rows in ``order``, with their 1-based rank in ``rank_col``.

    Spark pushes this limit down to each input partition before the shuffle, so a hot key shuffles only ``count``
    rows per partition. Above ``windowGroupLimitThreshold`` it does not, so the per-partition limit is applied explicitly.
    """
    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_rank = row_number().over(
            Window.partitionBy(*keys, "_part").orderBy(*order)
        )
        rows = rows.withColumn("_part", spark_partition_id()).withColumn(
            rank_col, local_rank
        )
        rows = rows.filter(f"{rank_col} <= {count}").drop("_part")
    global_rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, global_rank).filter(f"{rank_col} <= {count}")


def first_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Keep the ``count`` earliest rows of each key."""
    return top_n_per_key(
        rows, keys, [asc(name) for name in order], count, "_rank"
    ).drop("_rank")


def last_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Keep the ``count`` latest rows of each key."""
    return top_n_per_key(
        rows, keys, [desc(name) for name in order], count, "_rank"
    ).drop("_rank")
