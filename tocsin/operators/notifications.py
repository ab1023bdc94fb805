"""Notification processing before delivery: merging, throttling and linking to evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, try_subtract

from tocsin.operators.episodes import timer_episodes
from tocsin.operators.sequences import Sequences
from tocsin.operators.time_windows import TimeWindows


def merge_fired_windows(
    alarms: DataFrame, windows: TimeWindows, threshold: int
) -> DataFrame:
    """Merge each template's overlapping or adjacent fired windows into periods.

    A period's alarm count is the difference of two prefix sums over the time-ordered panes, which counts each
    alarm once without rescanning the input rows.
    """
    keys = ["alarm_id"]
    panes = Sequences.of(windows.panes(alarms, keys), keys, ["test_time"], like=alarms)
    prefix_sums = panes.running_sum("through", col("alarm_count")).rows
    window_counts = windows.group_panes(
        prefix_sums,
        keys,
        expr("min(through - alarm_count) AS before"),
        F.max("through").alias("through"),
    )
    fired = window_counts.filter(f"through - before >= {threshold}").withColumnRenamed(
        "start_ms", "test_time"
    )
    periods = panes.with_rows(fired).sessions("period", windows.size_ms).rows
    return periods.groupBy(*keys, col("period.test_time").alias("start_ms")).agg(
        windows.end(F.max("test_time")).alias("end_ms"),
        count("*").alias("window_count"),
        expr("max(through - before) AS peak_count"),
        expr("max(through) - min(before) AS alarm_count"),
    )


def throttle(
    alarms: DataFrame, threshold: int, within_ms: int, quiet_ms: int
) -> DataFrame:
    """Return the alarms that trigger a page, each with the ``suppressed_count`` of pages throttled after it.

    An alarm is a candidate if it brings its template to ``threshold`` alarms in less than ``within_ms``. It is
    suppressed if a page was sent less than ``quiet_ms`` earlier.
    """
    time = col("test_time")
    spans = Sequences.of(alarms, ["alarm_id"], ["test_time", "seq"]).look_back(
        threshold - 1,
        lambda window: {
            "span_ms": try_subtract(time, lag(time, threshold - 1).over(window))
        },
    )
    timer_cols = {"duration": lit(quiet_ms), "alarm_count": lit(1)}
    candidates = spans.transform(
        lambda df: df.filter(f"span_ms < {within_ms}")
        .drop("span_ms")
        .withColumns(timer_cols)
    )
    return timer_episodes(candidates).selectExpr(
        *alarms.columns, "alarm_count - 1 AS suppressed_count"
    )


def window_evidence(alarms: DataFrame, windows: TimeWindows) -> DataFrame:
    """Return each alarm in a fired window, with its row number (``place``) and whether the notification ``listed`` it.

    ``threshold`` is overwritten with that of the window's first alarm, and ``alarm_count`` is the window's total.
    """
    arrivals = Sequences.of(windows.assign(alarms), ["alarm_id", "start_ms"], ["seq"])
    # The bitwise complement reverses the sort order, so the running maximum selects the first alarm.
    with_opener = arrivals.running_max(
        "opener", expr("struct(~seq AS earliness, threshold)")
    )
    ranked = with_opener.numbered("place").sized("alarm_count").rows
    fired = (
        ranked.withColumn("threshold", col("opener.threshold"))
        .drop("opener")
        .filter("alarm_count >= threshold")
    )
    return fired.withColumn("listed", expr("place > alarm_count - threshold"))


def notifications_from_evidence(evidence: DataFrame) -> DataFrame:
    """Derive notifications from the evidence table so that the two are always consistent."""
    grouped = evidence.filter("listed").groupBy(
        "alarm_id", "start_ms", "alarm_count", "threshold"
    )
    return grouped.agg(
        expr("sort_array(collect_list(struct(seq, task_id))).task_id AS task_ids")
    )
