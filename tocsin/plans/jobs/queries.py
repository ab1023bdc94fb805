"""End-to-end jobs. Each query replays a stored table through a job as a backlog and returns the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.jobs import alarm_feed, rule_store, uploads
from tocsin.jobs.definition import run_backlog
from tocsin.plans.outputs import Outputs
from tocsin.sources.tables import read_table


def job_template_rule_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge one template scan into a rule store seeded with the stored rules, and return its contents."""
    store = Outputs(spark, "job_template_rule_sync", output_dir).table("rules")
    templates = read_table(spark, data_dir, "alarm_templates")
    rule_store.sync_rules(
        store, templates, initial_rules=read_table(spark, data_dir, "stored_rules")
    )
    return store.read()


def job_latest_rule_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alarms for uploaded messages that match the latest rule file."""
    return run_backlog(spark, data_dir, uploads.latest_rule_alarms)


def job_keyed_rule_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alarms for uploaded messages that match a single active rule, which each newly written file replaces."""
    return run_backlog(spark, data_dir, uploads.keyed_rule_alarms)


def job_all_rules_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all rule files against the uploaded messages and emit every match."""
    return run_backlog(spark, data_dir, uploads.all_rules_alarms)


def job_own_policy_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escalate the alarm feed with timers and five-minute windows, using each alarm's own duration and threshold."""
    return run_backlog(spark, data_dir, alarm_feed.own_policy_escalation, batches=3)


def job_custom_rule_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all user-defined SQL rules and emit every match."""
    return run_backlog(spark, data_dir, rule_store.custom_rule_alarms)


def job_alarm_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all alarms to a table, retain its last three days and roll up older days into summaries."""
    return run_backlog(spark, data_dir, alarm_feed.alarm_retention, batches=3)
