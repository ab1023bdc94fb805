"""Queries over runs of consecutive alarms and timer episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tocsin.escalation_settings import TIMER_UNIT_MS
from tocsin.functions.values import MAX_LONG, first_items
from tocsin.operators.alarms import DEFAULT_POLICY
from tocsin.operators.count_windows import (
    filter_complete_runs,
    find_failure_runs,
    filter_finite_scores,
    first_alarm_interval,
    sliding_frames,
    tumbling_frames,
    with_mean_score,
)
from tocsin.operators.episodes import timer_episodes
from tocsin.operators.lookups import join_lookup
from tocsin.operators.matching import extract_measurements
from tocsin.operators.sequences import Sequences
from tocsin.plans.inputs import count_strategy_alarms, timed_alarms
from tocsin.sources.tables import read_table

_RUN_COLUMNS = ("task_id", "test_time", "interval_min")


def run_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify when the first three alarms in a template's five-alarm tumbling window fit the allowed time span."""
    frames = tumbling_frames(
        count_strategy_alarms(spark, data_dir), ["alarm_id"], 5, _RUN_COLUMNS
    )
    runs = filter_complete_runs(
        frames, first_items("frame", 3), 3, first_alarm_interval()
    )
    return runs.selectExpr(
        "alarm_id", "block_no", "seq AS fired_seq", "span_ms", "run.task_id AS task_ids"
    )


def run_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify whenever a template's last five alarms fall within six reporting intervals."""
    frames = sliding_frames(
        count_strategy_alarms(spark, data_dir), ["alarm_id"], 5, _RUN_COLUMNS
    ).rows
    return filter_complete_runs(
        frames, col("frame"), 5, first_alarm_interval()
    ).selectExpr(
        "alarm_id",
        "seq AS fired_seq",
        "run[0].seq AS first_seq",
        "span_ms",
        "run.task_id AS task_ids",
    )


def run_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify whenever a task's last three alarms fall within four of its configured reporting intervals."""
    frames = sliding_frames(
        count_strategy_alarms(spark, data_dir, "task_id"), ["task_id"], 3, ["test_time"]
    ).rows
    intervals = (
        read_table(spark, data_dir, "probe_tasks")
        .filter("interval_min > 0")
        .select("task_id", "interval_min")
    )
    enriched = join_lookup(
        frames.select("task_id", "seq", "frame"), intervals, ["task_id"]
    )
    enriched = enriched.fillna({"interval_min": DEFAULT_POLICY.interval_min})
    runs = filter_complete_runs(enriched, col("frame"), 3, col("interval_min"))
    return runs.selectExpr(
        "task_id", "seq AS fired_seq", "interval_min", "span_ms", "run.seq AS seqs"
    )


def moving_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average score over each template's last five alarms, excluding those without a finite score."""
    scores = filter_finite_scores(read_table(spark, data_dir, "alarm_feed"), "alarm_id")
    frames = sliding_frames(scores, ["alarm_id"], 5, ["score"]).rows
    return with_mean_score(frames).select(
        "seq", "alarm_id", "sample_count", "mean_score"
    )


def unbroken_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive failures per task, and when a healthy measurement cleared each run."""
    messages = read_table(spark, data_dir, "probe_messages").filter(
        "id IS NOT NULL AND test_time IS NOT NULL"
    )
    return find_failure_runs(
        extract_measurements(messages, read_table(spark, data_dir, "alarm_templates"))
    )


def timer_episodes_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay timer escalation in event time, using the duration and threshold of each episode's first alarm.

    Episodes interrupted by an alarm with a different duration are dropped.
    """
    alarms = timed_alarms(spark, data_dir).filter(
        "threshold >= 1 AND sign(interval_min) * sign(window_size) > 0"
    )
    duration_sql = f"coalesce(try_multiply(try_multiply(interval_min, window_size), {TIMER_UNIT_MS}), {MAX_LONG})"
    timers = alarms.selectExpr(
        "alarm_id",
        "test_time",
        "seq",
        "threshold",
        f"{duration_sql} AS duration",
        "1 AS alarm_count",
    )
    episodes = timer_episodes(Sequences.of(timers, ["alarm_id"], ["test_time", "seq"]))
    return episodes.filter("NOT displaced").selectExpr(
        "alarm_id",
        "seq AS first_seq",
        "test_time AS start_ms",
        "deadline AS end_ms",
        "alarm_count",
        "threshold",
        "alarm_count >= threshold AS fired",
    )
