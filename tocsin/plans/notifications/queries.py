"""Queries that generate, merge and throttle notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tocsin.escalation_settings import BURST_WINDOWS, FIVE_MINUTES, THRESHOLD
from tocsin.functions.notices import escalation_notice, moving_score_notice
from tocsin.functions.values import MINUTE_MS, SECOND_MS
from tocsin.operators.alarms import generate_alarms
from tocsin.operators.count_windows import (
    filter_finite_scores,
    sliding_frames,
    with_mean_score,
)
from tocsin.operators.incidents import group_incidents
from tocsin.operators.lookups import join_lookup
from tocsin.operators.notifications import (
    merge_fired_windows,
    notifications_from_evidence,
    throttle,
    window_evidence,
)
from tocsin.operators.policies import escalate_by_policy, policy_findings
from tocsin.operators.time_windows import threshold_notifications
from tocsin.plans.inputs import time_strategy_alarms, timed_alarms
from tocsin.plans.outputs import Outputs
from tocsin.sources.tables import read_table


def burst_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match stored measurements and render a notice when even tasks raise three alarms in a 30s sliding window."""
    messages = read_table(spark, data_dir, "probe_messages").filter(
        "alarm_id IS NOT NULL AND test_time > 0"
    )
    alarms = generate_alarms(
        messages, read_table(spark, data_dir, "alarm_templates")
    ).filter("strategy = 'time'")
    fired = threshold_notifications(alarms, BURST_WINDOWS, ["alarm_id"], "task_id")
    notifications = fired.selectExpr(
        "alarm_id", "start_ms", "alarm_count", "newest.task_id AS task_ids"
    )
    return notifications.withColumn("notice", escalation_notice("task_ids", "alarm_id"))


def moving_score_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a notice for each template rule match, with the moving average of the template's last five scores."""
    alarms = generate_alarms(
        read_table(spark, data_dir, "probe_messages"),
        read_table(spark, data_dir, "alarm_templates"),
    )
    means = with_mean_score(
        sliding_frames(
            filter_finite_scores(alarms, "alarm_id"), ["alarm_id"], 5, ["score"]
        ).rows
    )
    notice = moving_score_notice("sample_count", col("mean_score"))
    return means.select(
        "seq", "alarm_id", "sample_count", "mean_score", notice.alias("notice")
    )


def policy_escalation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write notifications from each template's escalation policy to one table, and record missing or invalid policies."""
    policies = read_table(spark, data_dir, "alarm_policies")
    outputs = Outputs(spark, "policy_escalation", output_dir)
    outputs.store(
        "policy_findings",
        policy_findings(read_table(spark, data_dir, "alarm_feed"), policies),
    )
    return outputs.store(
        "notifications", escalate_by_policy(timed_alarms(spark, data_dir), policies)
    )


def merge_repeated_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping 30-second notifications of each burst into a single interval per template."""
    return merge_fired_windows(
        timed_alarms(spark, data_dir).filter("strategy = 'time'"),
        BURST_WINDOWS,
        THRESHOLD,
    )


def notification_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify on three alarms in 30 seconds, with a 30-minute cooldown per template, and count suppressions."""
    alarms = timed_alarms(spark, data_dir).select(
        "seq", "alarm_id", "task_id", "test_time"
    )
    notifications = throttle(
        alarms, THRESHOLD, within_ms=30 * SECOND_MS, quiet_ms=30 * MINUTE_MS
    )
    return notifications.withColumnRenamed("test_time", "sent_ms")


def notification_evidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store five-minute notifications and their contributing alarms, enriched with task type for drill-down pages."""
    task_types = read_table(spark, data_dir, "probe_tasks").select(
        "task_id", "task_type_name"
    )
    alarms = time_strategy_alarms(spark, data_dir).select(
        "seq", "alarm_id", "task_id", "test_time", "threshold"
    )
    outputs = Outputs(spark, "notification_evidence", output_dir)
    evidence = outputs.store(
        "evidence",
        join_lookup(window_evidence(alarms, FIVE_MINUTES), task_types, ["task_id"]),
    )
    outputs.store("notifications", notifications_from_evidence(evidence))
    return evidence.select(
        "seq",
        "alarm_id",
        "start_ms",
        "task_id",
        "task_type_name",
        "place",
        "alarm_count",
        "listed",
    )


def incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alarms into one incident per outage, linking by template within 5 seconds or by task within 20 minutes."""
    alarms = read_table(spark, data_dir, "alarm_feed").filter("test_time IS NOT NULL")
    return group_incidents(
        alarms, template_gap_ms=5 * SECOND_MS, task_gap_ms=20 * MINUTE_MS
    )
