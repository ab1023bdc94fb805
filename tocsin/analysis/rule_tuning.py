"""Replay historical messages to evaluate existing and candidate rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lit, posexplode

from tocsin.operators.matching import (
    SCOPE_FIELDS,
    match_templates,
    extract_measurements,
    with_hits,
)
from tocsin.operators.rules import is_active
from tocsin.operators.time_windows import TimeWindows


def compute_rule_usage(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each rule's in-scope messages, hits and wins (first matches), and label it dead, shadowed or live."""
    scope_counts = messages.groupBy(*SCOPE_FIELDS).count()
    scopes = scope_counts.unpivot(
        "count", list(SCOPE_FIELDS), "scope_field", "scope_value"
    )
    in_scope = scopes.groupBy("scope_field", "scope_value").agg(
        F.sum("count").alias("in_scope")
    )
    ranked = with_hits(messages, rules).select(
        "received_at", posexplode("hits.rule_id").alias("place", "rule_id")
    )
    hit_stats = ranked.groupBy("rule_id").agg(
        F.count("*").alias("hits"),
        expr("count_if(place = 0) AS wins"),
        F.max("received_at").alias("last_hit_at"),
    )
    usage = rules.join(in_scope, ["scope_field", "scope_value"], "left").join(
        hit_stats, "rule_id", "left"
    )
    verdict_expr = "CASE WHEN hits = 0 THEN 'dead' WHEN wins = 0 THEN 'shadowed' ELSE 'live' END AS verdict"
    return usage.fillna(0).selectExpr(
        "rule_id", "in_scope", "hits", "wins", "last_hit_at", verdict_expr
    )


def backtest(messages: DataFrame, rules: DataFrame, templates: DataFrame) -> DataFrame:
    """Count the alarms kept, gained and lost per template if template rules replaced the stored rules."""
    eligible = messages.filter("alarm_id IS NOT NULL AND alarm_info_detail IS NULL")
    matched = match_templates(with_hits(eligible, rules), templates)
    comparison = matched.selectExpr(
        "alarm_id", "id", "size(hits) > 0 AS old", "is_hit AS new"
    )
    return comparison.groupBy("alarm_id").agg(
        F.count("*").alias("message_count"),
        expr("count_if(old AND new) AS kept"),
        expr("count_if(new AND NOT old) AS gained"),
        expr("count_if(old AND NOT new) AS lost"),
        expr("count(DISTINCT if(old <> new, id, NULL)) AS affected_tasks"),
    )


def sweep_bounds(
    messages: DataFrame,
    templates: DataFrame,
    bounds: Sequence[float],
    windows: TimeWindows,
    threshold: int,
) -> DataFrame:
    """Count the alarms, alarming tasks and notifications each candidate bound would produce per active template.

    All bounds are aggregated together to avoid multiplying the input rows by the number of bounds.
    """

    def count_above_bounds(alias: str) -> Column:
        return array(*[count_if(col("value") > bound) for bound in bounds]).alias(alias)

    measurements = extract_measurements(
        messages.filter("test_time IS NOT NULL"), templates
    )
    alarm_counts = [col("alarms")[index] for index in range(len(bounds))]
    per_window = windows.group(measurements, ["alarm_id"]).agg(
        F.count("*").alias("tested"), count_above_bounds("alarms")
    )
    volumes = per_window.groupBy("alarm_id").agg(
        F.sum("tested").alias("tested"),
        array(*[F.sum(count) for count in alarm_counts]).alias("alarm_count"),
        array(*[count_if(count >= threshold) for count in alarm_counts]).alias(
            "notifications"
        ),
    )
    peaks = (
        measurements.filter("id IS NOT NULL")
        .groupBy("alarm_id", "id")
        .agg(F.max("value").alias("value"))
    )
    task_counts = peaks.groupBy("alarm_id").agg(count_above_bounds("task_count"))

    active = templates.filter(is_active()).select(col("id").alias("alarm_id"))
    candidates = posexplode(lit([float(bound) for bound in bounds])).alias(
        "index", "bound"
    )
    grid = (
        active.join(volumes, "alarm_id", "left")
        .join(task_counts, "alarm_id", "left")
        .select("*", candidates)
    )
    count_exprs = [
        f"{name}[index] AS {name}"
        for name in ("alarm_count", "task_count", "notifications")
    ]
    return grid.selectExpr("alarm_id", "bound", "tested", *count_exprs).fillna(0)
