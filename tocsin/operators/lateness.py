"""Exact late-data detection: each alarm is compared with the maximum event time of all earlier arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    size,
)

from tocsin.functions.values import saturating_add
from tocsin.operators.sequences import Sequences
from tocsin.operators.time_windows import TimeWindows


def with_high_water_mark(
    alarms: DataFrame, previous_high_ms: int | None = None
) -> DataFrame:
    """Add ``high_ms``: the maximum ``test_time`` at a lower ``seq`` across all keys, or null for the first alarm.

    ``previous_high_ms`` is the high-water mark carried over from previous batches.
    """
    df = (
        Sequences.of(alarms, [], ["seq"])
        .running_max("high_ms", col("test_time"), include_own=False)
        .rows
    )
    return df.withColumn("high_ms", greatest("high_ms", lit(previous_high_ms)))


def was_closed(windows: TimeWindows, start: Column, delay_ms: int = 0) -> Column:
    """Check whether the window at ``start`` had closed when the alarm arrived, allowing ``delay_ms`` of lateness."""
    return (
        saturating_add(windows.end(start), lit(delay_ms)) <= col("high_ms")
    ).eqNullSafe(True)


def count_missed_windows(windows: TimeWindows) -> Column:
    """Count the windows containing the alarm that had already closed when it arrived."""
    return size(
        F.filter(
            windows.starts(col("test_time")), lambda start: was_closed(windows, start)
        )
    )


def sweep_delays(
    alarms: DataFrame, windows: TimeWindows, threshold: int, delays_ms: Sequence[int]
) -> DataFrame:
    """Count kept and dropped alarms and notifications in a single pass, returning one row per allowed delay."""
    per_window = windows.group(
        with_high_water_mark(alarms.select("seq", "alarm_id", "test_time")),
        ["alarm_id"],
    ).agg(
        count("*").alias("total"),
        array(
            *[
                count_if(~was_closed(windows, col("start_ms"), delay))
                for delay in delays_ms
            ]
        ).alias("kept"),
    )
    summary_exprs = [
        f"""struct(
            {delay}L AS delay_ms,
            coalesce(sum(kept[{index}]), 0) AS kept_alarms,
            coalesce(sum(total - kept[{index}]), 0) AS dropped_alarms,
            count_if(kept[{index}] >= {threshold}) AS notifications,
            count_if(kept[{index}] < {threshold} AND total >= {threshold}) AS lost_notifications)"""
        for index, delay in enumerate(delays_ms)
    ]
    return per_window.selectExpr(
        f"array({', '.join(summary_exprs)}) AS outcomes"
    ).select(inline("outcomes"))
