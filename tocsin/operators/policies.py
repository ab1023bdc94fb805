"""Escalation policies with a per-template strategy, window and threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct

from tocsin.functions.values import SECOND_MS, last_items
from tocsin.operators.count_windows import (
    filter_complete_runs,
    first_alarm_interval,
    sliding_frames,
)
from tocsin.operators.lookups import join_lookup
from tocsin.operators.time_windows import (
    SMALL_THRESHOLD,
    TimeWindows,
    max_reachable_threshold,
    threshold_notifications,
)

_POLICY_WINDOWS = TimeWindows("size_ms", "slide_ms", "offset_ms")
_WINDOW_MS_EXPRS = [
    f"{name}_s * {SECOND_MS}L AS {name}_ms" for name in ("size", "slide", "offset")
]

_WINDOW_FAULT_SQL = """
    CASE WHEN size_s IS NULL OR slide_s IS NULL OR offset_s IS NULL THEN 'window_not_set'
         WHEN size_s <= 0 THEN 'size_not_positive'
         WHEN abs(bigint(offset_s)) >= slide_s THEN 'offset_reaches_slide' END"""
_POLICY_FAULT_SQL = f"""
    CASE WHEN threshold IS NULL OR threshold < 1 THEN 'threshold_not_positive'
         WHEN strategy = 'time' THEN {_WINDOW_FAULT_SQL}
         WHEN NOT strategy <=> 'count' THEN 'unknown_strategy' END"""


def invalid_windows(policies: DataFrame) -> DataFrame:
    """Return the policies with invalid window settings, with the reason in ``fault``."""
    return policies.withColumn("fault", expr(_WINDOW_FAULT_SQL)).filter(
        "fault IS NOT NULL"
    )


def policy_findings(alarms: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the templates that cannot escalate because they have an invalid policy, or alarms but no policy."""
    invalid = policies.selectExpr("alarm_id", f"{_POLICY_FAULT_SQL} AS fault").filter(
        "fault IS NOT NULL"
    )
    unconfigured = (
        alarms.select("alarm_id")
        .dropna()
        .distinct()
        .join(policies, "alarm_id", "left_anti")
    )
    return invalid.unionByName(unconfigured.withColumn("fault", lit("no_policy")))


def digest_by_policy(
    alarms: DataFrame, policies: DataFrame, default_windows: TimeWindows
) -> DataFrame:
    """Return the alarm count and last detail per template and policy window, falling back to ``default_windows``."""
    settings = policies.filter(f"{_WINDOW_FAULT_SQL} IS NULL").selectExpr(
        "alarm_id", *_WINDOW_MS_EXPRS
    )
    fallbacks = {
        name: coalesce(name, lit(value))
        for name, value in vars(default_windows).items()
    }
    joined = join_lookup(alarms, settings, ["alarm_id"]).withColumns(
        {"defaulted": isnull("size_ms"), **fallbacks}
    )
    keys = ["alarm_id", "defaulted"]
    panes = _POLICY_WINDOWS.panes(
        joined, keys, F.max(struct("seq", "alarm_info_detail")).alias("last")
    )
    digests = _POLICY_WINDOWS.group_panes(
        panes,
        keys,
        F.sum("alarm_count").alias("alarm_count"),
        F.max("last")["alarm_info_detail"].alias("last_detail"),
    )
    window_end = _POLICY_WINDOWS.end(col("start_ms")).alias("end_ms")
    return digests.select(
        "alarm_id", "start_ms", window_end, "defaulted", "alarm_count", "last_detail"
    )


def _policy_runs(alarms: DataFrame, max_threshold: int) -> DataFrame:
    threshold = col("threshold")
    frame_cols = ["task_id", "test_time", "interval_min"]
    projected = alarms.select("seq", "alarm_id", "strategy", "threshold", *frame_cols)
    frames = sliding_frames(projected, ["alarm_id"], max_threshold, frame_cols).rows
    return filter_complete_runs(
        frames, last_items("frame", threshold), threshold, first_alarm_interval()
    ).selectExpr(
        "alarm_id",
        "seq AS mark",
        "strategy",
        "bigint(threshold) AS alarm_count",
        "run.task_id AS task_ids",
    )


def escalate_by_policy(alarms: DataFrame, policies: DataFrame) -> DataFrame:
    """Return time-based and count-based notifications for templates with a valid policy.

    ``mark`` is the window start for the time strategy, and the run's last ``seq`` for the count strategy.
    """
    valid_policies = policies.filter(f"{_POLICY_FAULT_SQL} IS NULL")
    settings = valid_policies.selectExpr(
        "alarm_id", "strategy", "threshold", *_WINDOW_MS_EXPRS
    )
    joined = join_lookup(
        alarms.drop("strategy", "threshold"), settings, ["alarm_id"], "inner"
    )
    time_based = joined.filter("strategy = 'time'")
    count_based = joined.filter("strategy = 'count'")

    notifications = threshold_notifications(
        time_based, _POLICY_WINDOWS, ["alarm_id"], "task_id"
    ).selectExpr(
        "alarm_id",
        "start_ms AS mark",
        "'time' AS strategy",
        "alarm_count",
        "newest.task_id AS task_ids",
    )
    # Process large thresholds separately so that one such policy does not widen every template's window frame.
    max_threshold = max_reachable_threshold(count_based, ["alarm_id"])
    for low, high in (
        (1, min(max_threshold, SMALL_THRESHOLD)),
        (SMALL_THRESHOLD + 1, max_threshold),
    ):
        if low <= high:
            runs = _policy_runs(
                count_based.filter(col("threshold").between(low, high)), high
            )
            notifications = notifications.unionByName(runs)
    return notifications
