"""Queries over event-time windows. Re-sent alarms are not deduplicated, and string comparisons are exact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    try_subtract,
    when,
)

from tocsin.escalation_settings import (
    BURST_WINDOWS,
    DIGEST_WINDOWS,
    FIVE_MINUTES,
    THRESHOLD,
)
from tocsin.functions.values import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    finite_mean,
    is_finite,
)
from tocsin.operators.lateness import (
    count_missed_windows,
    sweep_delays,
    with_high_water_mark,
)
from tocsin.operators.policies import digest_by_policy, invalid_windows
from tocsin.operators.reducers import (
    longest_rise,
    flag_median_rows,
    reduce_windows,
    exponential_smoothing_reducer,
)
from tocsin.operators.time_windows import TimeWindows, threshold_notifications
from tocsin.plans.inputs import time_strategy_alarms, timed_alarms
from tocsin.plans.outputs import Outputs
from tocsin.sources.tables import read_table


def threshold_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify for each 30-second window (one-second slide) whose alarm count reaches its first alarm's threshold."""
    fired = threshold_notifications(
        time_strategy_alarms(spark, data_dir), BURST_WINDOWS, ["alarm_id"], "task_id"
    )
    return fired.selectExpr(
        "alarm_id", "start_ms", "alarm_count", "threshold", "newest.task_id AS task_ids"
    )


def threshold_long_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify for 5-, 10- and 30-minute windows with a one-minute slide. All three are built from the same panes."""
    alarms = time_strategy_alarms(spark, data_dir)
    sizes_ms = [size_min * MINUTE_MS for size_min in (5, 10, 30)]
    panes = TimeWindows.tumbling(MINUTE_MS)
    fired = threshold_notifications(
        alarms, panes, ["alarm_id"], "task_id", with_oldest=True, sizes_ms=sizes_ms
    )
    return fired.selectExpr(
        f"int(size_ms div {MINUTE_MS}) AS size_min",
        "alarm_id",
        "start_ms",
        "alarm_count",
        "threshold",
        "oldest.task_id AS first_task_ids",
        "newest.task_id AS last_task_ids",
    )


def threshold_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify per task rather than per template, in 30-minute tumbling windows."""
    alarms = time_strategy_alarms(spark, data_dir, key="task_id")
    fired = threshold_notifications(
        alarms, TimeWindows.tumbling(30 * MINUTE_MS), ["task_id"], "alarm_id"
    )
    return fired.selectExpr(
        "task_id",
        "start_ms",
        "alarm_count",
        "threshold",
        "newest.seq AS seqs",
        "newest.alarm_id AS alarm_ids",
    )


def window_offset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms and tasks in windows offset from the epoch: short sliding windows and UTC+8 calendar days."""
    alarms = timed_alarms(spark, data_dir)
    window_specs = {
        "short": TimeWindows(5 * SECOND_MS, 3 * SECOND_MS, -SECOND_MS),
        "local_day": TimeWindows.tumbling(DAY_MS, -8 * HOUR_MS),
    }
    counts = [
        windows.group(
            alarms.withColumn("shape", lit(spec_name)), ["shape", "alarm_id"]
        ).agg(
            windows.end(col("start_ms")).alias("end_ms"),
            count("*").alias("alarm_count"),
            count_distinct("task_id").alias("task_count"),
        )
        for spec_name, windows in window_specs.items()
    ]
    return reduce(DataFrame.union, counts)


def window_gapped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms in two-second windows with a three-second slide. Alarms between windows are excluded."""
    grouped = TimeWindows(2 * SECOND_MS, 3 * SECOND_MS).group(
        timed_alarms(spark, data_dir), ["alarm_id"]
    )
    return grouped.agg(
        count("*").alias("alarm_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def window_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics over finite scores, and the highest-scoring task, per template and five-minute window.

    For other statistics, pass your own aggregates to ``TimeWindows.group(...).agg``.
    """
    alarms = timed_alarms(spark, data_dir).withColumn(
        "score", when(is_finite("score"), col("score"))
    )
    group_keys = ["alarm_id", "start_ms"]
    scores = FIVE_MINUTES.assign(alarms).select(*group_keys, "seq", "task_id", "score")
    flagged = flag_median_rows(scores, group_keys, "score", "is_middle")
    return flagged.groupBy(*group_keys).agg(
        count("*").alias("alarm_count"),
        count_distinct("task_id").alias("task_count"),
        finite_mean(col("score")).alias("mean_score"),
        finite_mean(expr("if(is_middle, score, NULL)")).alias("median_score"),
        F.max("score").alias("max_score"),
        expr(
            "min_by(task_id, if(score IS NULL, NULL, struct(-score, seq))) AS worst_task_id"
        ),
    )


def window_user_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed score and longest increasing run per template and five-minute window, in arrival order.

    For other reductions, pass your own ``OrderedReducer`` to ``reduce_windows``.
    """
    reducers = {
        "smoothed_score": exponential_smoothing_reducer(col("score")),
        "longest_rise": longest_rise(col("score")),
    }
    return reduce_windows(
        timed_alarms(spark, data_dir).filter(is_finite("score")),
        FIVE_MINUTES,
        ["alarm_id"],
        reducers,
    )


def policy_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize alarms in each template's configured windows. Invalid settings are recorded and use the default."""
    policies = read_table(spark, data_dir, "alarm_policies")
    Outputs(spark, "policy_windows", output_dir).store(
        "invalid_policies", invalid_windows(policies)
    )
    return digest_by_policy(timed_alarms(spark, data_dir), policies, DIGEST_WINDOWS)


def late_alarm_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order alarms, their lag and the windows that had already closed when they arrived."""
    alarms = timed_alarms(spark, data_dir).select("seq", "alarm_id", "test_time")
    late_alarms = with_high_water_mark(alarms).filter("test_time < high_ms")
    return late_alarms.select(
        "seq",
        "alarm_id",
        "high_ms",
        try_subtract("high_ms", "test_time").alias("lag_ms"),
        (count_missed_windows(FIVE_MINUTES) > 0).alias("missed_five_minute"),
        count_missed_windows(DIGEST_WINDOWS).alias("missed_digest_windows"),
    )


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alarms and five-minute notifications lost at each watermark delay, from zero to one hour."""
    delays_ms = (0, SECOND_MS, 10 * SECOND_MS, MINUTE_MS, 10 * MINUTE_MS, HOUR_MS)
    return sweep_delays(
        timed_alarms(spark, data_dir), FIVE_MINUTES, THRESHOLD, delays_ms
    )
