"""Build alarms from matched messages, validate them and assign an escalation strategy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnan, lit, pmod, when

from tocsin.functions.values import conditional_array, numeric_id
from tocsin.operators.lookups import join_lookup
from tocsin.operators.matching import match_templates, metric_value
from tocsin.operators.rules import is_active, template_metric

STRATEGIES = ("time", "count")
UNKNOWN_STRATEGY = "unknown"
ALARM_COLUMNS = (
    "seq",
    "task_id",
    "alarm_id",
    "rule_id",
    "alarm_info_detail",
    "score",
    "strategy",
    "window_size",
    "threshold",
    "interval_min",
    "test_time",
)


@dataclass(frozen=True)
class Policy:
    """Escalation settings for an alarm."""

    window_size: int = 5
    threshold: int = 3
    interval_min: int = 10


DEFAULT_POLICY = Policy()


def strategy_for_task(task_id: Column) -> Column:
    """Return the escalation strategy: ``time`` for even task ids, ``count`` for odd ones, otherwise ``unknown``."""
    parity = pmod(numeric_id(task_id), 2)
    return (
        when(parity == 0, "time").when(parity == 1, "count").otherwise(UNKNOWN_STRATEGY)
    )


def with_policy(alarms: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add ``task_id``, ``strategy`` and the ``policy`` settings to matched messages."""
    policy_cols = {name: expr(f"{value}L") for name, value in vars(policy).items()}
    return alarms.withColumns(
        {"task_id": col("id"), "strategy": strategy_for_task(col("id")), **policy_cols}
    )


def generate_alarms(
    messages: DataFrame, templates: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Match messages against the templates and add the task, score, strategy and policy to each alarm.

    Alarms raised by the probe itself keep their original detail and have a null ``rule_id`` and ``score``.
    """
    alarm_cols = {
        "rule_id": expr("if(is_hit, alarm_id, NULL)"),
        "alarm_info_detail": expr("if(is_hit, template_detail, alarm_info_detail)"),
        "score": expr("if(is_hit, value, NULL)"),
    }
    return with_policy(
        match_templates(messages, templates).filter("is_alarm").withColumns(alarm_cols),
        policy,
    )


def with_branch(alarms: DataFrame) -> DataFrame:
    """Add the escalation ``branch``: the alarm's strategy if it is recognized, otherwise ``unknown``."""
    strategy = col("strategy")
    return alarms.withColumn(
        "branch", when(strategy.isin(*STRATEGIES), strategy).otherwise(UNKNOWN_STRATEGY)
    )


def with_faults(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Add ``faults``: the names of the checks whose condition is true, in the order given."""
    return df.withColumn(
        "faults",
        conditional_array((condition, lit(name)) for name, condition in checks.items()),
    )


def check_messages(messages: DataFrame, templates: DataFrame) -> DataFrame:
    """Validate each message, adding the ``faults`` that prevent routing, event-time processing or rule evaluation."""
    template_lookup = templates.select(
        col("id").alias("alarm_id"),
        is_active().alias("active"),
        template_metric().alias("metric"),
    )
    active = col("active")
    value = metric_value(messages, col("metric"))
    checks = {
        "bad_id": numeric_id(col("id")).isNull(),
        "bad_time": expr("test_time IS NULL OR test_time <= 0"),
        "unknown_template": active.isNull(),
        "inactive_template": ~active,
        "no_metric": active.isNotNull() & (value.isNull() | isnan(value)),
    }
    return with_faults(
        join_lookup(messages, template_lookup, ["alarm_id"]), checks
    ).drop("active", "metric")


def _template_hits(messages: DataFrame, templates: DataFrame) -> DataFrame:
    hits = match_templates(messages, templates).filter("is_hit")
    return hits.selectExpr("seq", "alarm_id", "struct(metric, value AS score) AS test")


def initial_alarm_table(messages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the alarms raised by the templates, in the schema that ``reconcile_alarm_table`` maintains."""
    return _template_hits(messages, templates).selectExpr(
        "seq", "alarm_id", "'unchanged' AS outcome", "test.*"
    )


def reconcile_alarm_table(
    stored_alarms: DataFrame, messages: DataFrame, templates: DataFrame
) -> DataFrame:
    """Reconcile stored alarms with updated templates, recording each row's latest change in ``outcome``.

    Retracted alarms are soft-deleted. Rows that are already up to date keep their outcome, so this is idempotent.
    """
    existing = stored_alarms.selectExpr(
        "seq", "alarm_id", "outcome", "struct(metric, score) AS stored_test"
    )
    outcome_sql = """
        CASE WHEN test IS NULL THEN 'retracted'
             WHEN stored_test IS NULL OR outcome = 'retracted' THEN 'inserted'
             WHEN test.metric <> stored_test.metric THEN 'updated'
             ELSE outcome END AS outcome"""
    joined = existing.join(
        _template_hits(messages, templates), ["seq", "alarm_id"], "full"
    )
    merged = joined.selectExpr(
        "seq", "alarm_id", outcome_sql, "coalesce(test, stored_test) AS test"
    )
    return merged.select("seq", "alarm_id", "outcome", "test.*")
