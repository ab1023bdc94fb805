"""Event-time windows over ``test_time``, and escalation when a window's alarm count reaches a threshold.

Rows that belong to exactly the same windows form a *pane*. Sliding windows are built from pre-aggregated panes, so
each row is aggregated once however many windows contain it, and group sizes do not grow with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    try_add,
    try_subtract,
    when,
)

from tocsin.functions.values import saturating_add, first_items, floor_div, last_items
from tocsin.operators.lookups import join_lookup
from tocsin.operators.sequences import Sequences, first_rows, last_rows
from tocsin.session import materialize, shuffle_partitions

SMALL_THRESHOLD = 16
_WINDOWS_PER_BUCKET = 32
# A task holds its exploded panes and the merged windows at once, which can be over twice the exploded panes alone.
_TASKS_PER_PARTITION = 3


def _to_column(value: int | str) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


@dataclass(frozen=True)
class TimeWindows:
    """Half-open windows of ``size_ms`` that start at ``offset_ms`` plus every multiple of ``slide_ms``.

    The slide may exceed the size, which leaves gaps. A setting given as a column name can vary per row.
    All calculations use 64-bit epoch milliseconds, so they are independent of time zones.
    """

    size_ms: int | str
    slide_ms: int | str
    offset_ms: int | str = 0

    def __post_init__(self) -> None:
        if isinstance(self.size_ms, int) and self.size_ms <= 0:
            raise ValueError(f"the window size must be positive, not {self.size_ms}")
        if (
            isinstance(self.slide_ms, int)
            and isinstance(self.offset_ms, int)
            and abs(self.offset_ms) >= self.slide_ms
        ):
            raise ValueError(
                f"the slide ({self.slide_ms}) must exceed the magnitude of the offset ({self.offset_ms})"
            )

    @classmethod
    def tumbling(cls, size_ms: int, offset_ms: int = 0) -> TimeWindows:
        return cls(size_ms, size_ms, offset_ms)

    @property
    def is_tumbling(self) -> bool:
        return self.size_ms == self.slide_ms

    @property
    def setting_columns(self) -> list[str]:
        return [
            value
            for value in (self.size_ms, self.slide_ms, self.offset_ms)
            if isinstance(value, str)
        ]

    def last_start(self, event_time: Column) -> Column:
        """Return the latest window start at or before ``event_time``, or null on 64-bit overflow."""
        slide = _to_column(self.slide_ms)
        return try_subtract(
            event_time,
            pmod(pmod(event_time, slide) - _to_column(self.offset_ms), slide),
        )

    def end(self, start: Column) -> Column:
        return saturating_add(start, _to_column(self.size_ms))

    def starts(self, event_time: Column) -> Column:
        """Return the start times of all windows containing ``event_time``, or null if it falls in a gap."""
        first = self._first_start(event_time)
        last = self.last_start(event_time)
        return when(first <= last, sequence(first, last, _to_column(self.slide_ms)))

    def stretch(self, event_time: Column) -> Column:
        """Return the time bucket. Each spans a fixed number of window lengths, which bounds its panes per key."""
        return floor_div(
            floor_div(event_time, _to_column(self.size_ms)), _WINDOWS_PER_BUCKET
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and containing window, with the window's ``start_ms``."""
        event_time = col("test_time")
        if self.is_tumbling:
            return df.withColumn("start_ms", self.last_start(event_time)).filter(
                "start_ms IS NOT NULL"
            )
        return df.withColumn("start_ms", explode(self.starts(event_time)))

    def group(self, df: DataFrame, keys: Sequence[str]) -> GroupedData:
        """Group rows by key and window for aggregation."""
        return self.assign(df).groupBy(*keys, *self.setting_columns, "start_ms")

    def group_panes(
        self, panes: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate pane summaries by key and window.

        Exploding panes into windows multiplies the row count, so the shuffle comes first. Each pane goes to the one or
        two time buckets in which its windows start, and each window is fully aggregated in its bucket's task. Sliding
        windows use a fixed partition count because adaptive query execution would size partitions before the explode.
        """
        partition_keys = [*keys, "_stretch"]
        bucketed = panes.withColumn(
            "_stretch", explode(self._stretches(col("test_time")))
        )
        num_partitions = _TASKS_PER_PARTITION * shuffle_partitions(panes.sparkSession)
        partitioned = (
            bucketed.repartition(*partition_keys)
            if self.is_tumbling
            else bucketed.repartition(num_partitions, *partition_keys)
        )
        merged = self.group(partitioned, partition_keys).agg(*aggregates)
        return merged.filter(self.stretch(col("start_ms")) == col("_stretch")).drop(
            "_stretch"
        )

    def with_pane(self, df: DataFrame) -> DataFrame:
        """Add ``pane_ms``, the latest window start or end at or before the row's event time."""
        event_time = col("test_time")
        pane_start = self.last_start(event_time)
        if not self.is_tumbling:
            pane_start = greatest(
                pane_start, self._last_expired(event_time) + _to_column(self.size_ms)
            )
        return df.withColumn("pane_ms", pane_start)

    def panes(
        self, df: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate each pane into ``alarm_count``, its maximum ``test_time`` and any additional aggregates."""
        grouped = self.with_pane(df).groupBy(*keys, *self.setting_columns, "pane_ms")
        return grouped.agg(
            count("*").alias("alarm_count"),
            F.max("test_time").alias("test_time"),
            *aggregates,
        )

    def _last_expired(self, event_time: Column) -> Column:
        return self.last_start(try_subtract(event_time, _to_column(self.size_ms)))

    def _first_start(self, event_time: Column) -> Column:
        return try_add(self._last_expired(event_time), _to_column(self.slide_ms))

    def _stretches(self, event_time: Column) -> Column:
        """Return the time buckets in which the windows containing ``event_time`` start, or null if it falls in a gap."""
        last = self.last_start(event_time)
        first = last if self.is_tumbling else self._first_start(event_time)
        return when(
            first <= last, sequence(self.stretch(first), self.stretch(last), lit(1))
        )


def max_reachable_threshold(alarms: DataFrame, keys: Sequence[str]) -> int:
    """Return an upper bound on the alarms listed per notification, ignoring large thresholds their key never reaches."""
    max_threshold = alarms.agg(F.max("threshold")).collect()[0][0] or 1
    if max_threshold <= SMALL_THRESHOLD:
        return max_threshold
    counts = alarms.groupBy(*keys, "threshold").count()
    totals = counts.withColumn("total", F.sum("count").over(Window.partitionBy(*keys)))
    return (
        totals.filter("threshold <= total").agg(F.max("threshold")).collect()[0][0] or 1
    )


def panes_with_evidence(
    alarms: DataFrame,
    windows: TimeWindows,
    keys: Sequence[str],
    evidence_col: str,
    limit: int,
    *aggregates: Column,
    with_oldest: bool = False,
) -> DataFrame:
    """Aggregate panes, collecting (seq, ``evidence_col``) for each pane's last ``limit`` alarms as ``newest``.

    ``with_oldest`` also collects its first alarms as ``oldest``. The limit is applied before the shuffle.
    """
    pane_keys = [*keys, *windows.setting_columns, "pane_ms"]
    items = windows.with_pane(alarms).select(
        *pane_keys, "seq", struct("seq", evidence_col).alias("item")
    )
    panes = windows.panes(alarms, keys, *aggregates)
    selectors = (
        {"newest": last_rows, "oldest": first_rows}
        if with_oldest
        else {"newest": last_rows}
    )
    for name, selector in selectors.items():
        evidence = (
            selector(items, pane_keys, ["seq"], limit)
            .groupBy(*pane_keys)
            .agg(collect_list("item").alias(name))
        )
        panes = panes.join(evidence, pane_keys)
    return panes


def merge_evidence(array_col: str) -> Column:
    """Merge the evidence arrays of several summaries into one, ordered by ``seq``."""
    return sort_array(flatten(collect_list(array_col)))


def _collect_large_evidence(
    alarms: DataFrame,
    window_keys: Sequence[str],
    evidence_col: str,
    output_cols: Sequence[str],
) -> DataFrame:
    """Collect the last and first ``threshold`` alarms of each fired window, ranking large windows in parallel."""
    ranked = Sequences.of(alarms, window_keys, ["seq"]).numbered("_place").rows
    predicates = {
        "newest": expr("_place > alarm_count - threshold"),
        "oldest": expr("_place <= threshold"),
    }
    arrays = [
        sort_array(
            collect_list(when(predicates[name], struct("seq", evidence_col)))
        ).alias(name)
        for name in output_cols
    ]
    return ranked.groupBy(*window_keys, "alarm_count", "first_seq", "threshold").agg(
        *arrays
    )


def threshold_notifications(
    alarms: DataFrame,
    windows: TimeWindows,
    keys: Sequence[str],
    evidence_col: str,
    with_oldest: bool = False,
    sizes_ms: Sequence[int] = (),
) -> DataFrame:
    """Return one row per window whose ``alarm_count`` reaches the ``threshold`` (>= 1) of its first alarm by ``seq``.

    ``newest``, and optionally ``oldest``, contain exactly ``threshold`` alarms. Overlapping windows fire independently.
    With ``sizes_ms``, windows of each size slide in steps of the tumbling ``windows`` and share their panes.

    Panes retain only enough alarms for the small thresholds. Windows with a large threshold are evaluated from
    counts alone, and only those that fire are joined back to their alarms.
    """
    output_windows = (
        TimeWindows("size_ms", windows.slide_ms, windows.offset_ms)
        if sizes_ms
        else windows
    )
    selectors = (
        {"newest": last_items, "oldest": first_items}
        if with_oldest
        else {"newest": last_items}
    )
    threshold = col("threshold")
    first_alarm_aggs = F.min("seq").alias("first_seq"), min_by(
        "threshold", "seq"
    ).alias("threshold")
    window_aggs = [
        F.sum("alarm_count").alias("alarm_count"),
        F.min("first_seq").alias("first_seq"),
        min_by("threshold", "first_seq").alias("threshold"),
    ]

    def explode_sizes(panes: DataFrame) -> DataFrame:
        return (
            panes.withColumn("size_ms", explode(lit(list(sizes_ms))))
            if sizes_ms
            else panes
        )

    limit, max_threshold = alarms.select(
        F.max(when(threshold <= SMALL_THRESHOLD, threshold)), F.max(threshold)
    ).first()
    panes = panes_with_evidence(
        alarms,
        windows,
        keys,
        evidence_col,
        limit or 1,
        *first_alarm_aggs,
        with_oldest=with_oldest,
    )
    merged = output_windows.group_panes(
        explode_sizes(panes),
        keys,
        *window_aggs,
        *[merge_evidence(name).alias(name) for name in selectors],
    )
    fired = merged.filter(f"threshold <= least(alarm_count, {SMALL_THRESHOLD})")
    fired = fired.withColumns(
        {name: selector(name, threshold) for name, selector in selectors.items()}
    )
    if (max_threshold or 0) <= SMALL_THRESHOLD:
        return fired

    pane_keys = [*keys, *windows.setting_columns, "pane_ms"]
    window_keys = [*keys, *output_windows.setting_columns, "start_ms"]
    counts = explode_sizes(materialize(windows.panes(alarms, keys, *first_alarm_aggs)))
    large_windows = output_windows.group_panes(counts, keys, *window_aggs)
    large_windows = materialize(
        large_windows.filter(
            f"threshold > {SMALL_THRESHOLD} AND alarm_count >= threshold"
        )
    )
    if large_windows.isEmpty():
        return fired
    large_windows = large_windows.select(
        struct(*window_keys).alias("_window"), "alarm_count", "first_seq", "threshold"
    )
    pane_windows = output_windows.assign(counts).select(
        struct(*pane_keys).alias("_pane"), struct(*window_keys).alias("_window")
    )
    fired_panes = materialize(
        join_lookup(pane_windows, large_windows, ["_window"], "inner")
    )
    pane_alarms = windows.with_pane(alarms).select(
        struct(*pane_keys).alias("_pane"), "seq", evidence_col
    )
    evidence = _collect_large_evidence(
        join_lookup(pane_alarms, fired_panes, ["_pane"], "inner").drop("_pane"),
        ["_window"],
        evidence_col,
        selectors,
    )
    return fired.unionByName(evidence.select("_window.*", "*").drop("_window"))
