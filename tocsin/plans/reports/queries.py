"""Queries that help tune rules and escalation settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.analysis.alarm_load import (
    find_cofiring_templates,
    top_tasks_by_alarm_count,
    rollup_alarm_rates,
    sweep_escalation,
)
from tocsin.analysis.availability import daily_availability
from tocsin.analysis.rule_tuning import backtest, sweep_bounds, compute_rule_usage
from tocsin.escalation_settings import FIVE_MINUTES, THRESHOLD
from tocsin.operators.matching import match_templates
from tocsin.plans.inputs import timed_alarms
from tocsin.sources.tables import read_table


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each stored rule is in scope, matches and ranks first, to find unused and shadowed rules."""
    return compute_rule_usage(
        read_table(spark, data_dir, "probe_messages"),
        read_table(spark, data_dir, "stored_rules"),
    )


def rule_change_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alarms gained and lost if template-derived rules replaced the hand-tuned rule store."""
    rules = read_table(spark, data_dir, "stored_rules")
    templates = read_table(spark, data_dir, "alarm_templates")
    return backtest(read_table(spark, data_dir, "probe_messages"), rules, templates)


def bound_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms, tasks and five-minute notifications per template for each of seven candidate bounds."""
    messages = read_table(spark, data_dir, "probe_messages")
    templates = read_table(spark, data_dir, "alarm_templates")
    return sweep_bounds(
        messages, templates, (0, 0.5, 1, 1.5, 2, 3, 5), FIVE_MINUTES, THRESHOLD
    )


def escalation_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare notification volume when keyed by template or task, for three window sizes and three thresholds."""
    alarms = timed_alarms(spark, data_dir).filter("task_id IS NOT NULL")
    return sweep_escalation(
        alarms,
        keys=("alarm_id", "task_id"),
        sizes_min=(5, 10, 30),
        thresholds=(1, 3, 5),
    )


def alarm_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume and alarm rate by day and template, with daily, per-template and overall totals."""
    messages = read_table(spark, data_dir, "probe_messages").filter(
        "alarm_id IS NOT NULL"
    )
    return rollup_alarm_rates(
        match_templates(messages, read_table(spark, data_dir, "alarm_templates"))
    )


def top_noisy_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tasks by alarm count for each template."""
    alarms = read_table(spark, data_dir, "alarm_feed").filter(
        "alarm_id IS NOT NULL AND task_id IS NOT NULL"
    )
    return top_tasks_by_alarm_count(
        alarms, read_table(spark, data_dir, "probe_tasks"), places=5
    )


def template_cofiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find templates that escalate in the same five-minute window, suggesting a shared cause or redundant template."""
    return find_cofiring_templates(
        timed_alarms(spark, data_dir), FIVE_MINUTES, THRESHOLD
    )


def task_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alarm-free fraction of observed time per task and day, for service-level reports."""
    messages = read_table(spark, data_dir, "probe_messages").filter(
        "id IS NOT NULL AND test_time > 0"
    )
    matched = match_templates(messages, read_table(spark, data_dir, "alarm_templates"))
    return daily_availability(matched, read_table(spark, data_dir, "probe_tasks"))
