"""Task availability for service-level reports: the fraction of observed time with no alarm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    least,
    lit,
    try_multiply,
    when,
)

from tocsin.functions.values import DAY_MS, MINUTE_MS, saturating_add
from tocsin.operators.alarms import DEFAULT_POLICY
from tocsin.operators.lookups import join_lookup
from tocsin.operators.sequences import Sequences


def daily_availability(matched: DataFrame, tasks: DataFrame) -> DataFrame:
    """Compute availability per task and UTC day.

    Messages must have an ``id``, a positive ``test_time`` and ``is_alarm``. Each message's alarm state applies
    until the task's next message, capped at one reporting interval.
    """
    messages = matched.selectExpr(
        "id AS task_id", "-test_time AS age", "~seq AS place", "is_alarm"
    )
    newest_first = Sequences.of(messages, ["task_id"], ["age", "place"])
    with_next_time = newest_first.look_back(
        1, lambda window: {"next_ms": -lag("age").over(window)}
    ).rows
    intervals = tasks.filter("interval_min > 0").select("task_id", "interval_min")
    interval_ms = try_multiply(
        coalesce("interval_min", lit(DEFAULT_POLICY.interval_min)), lit(MINUTE_MS)
    )
    spans = join_lookup(with_next_time, intervals, ["task_id"]).withColumn(
        "from_ms", -col("age")
    )
    spans = spans.withColumn(
        "to_ms", least("next_ms", saturating_add(col("from_ms"), interval_ms))
    ).filter("to_ms > from_ms")
    daily_spans = spans.withColumn(
        "day_ms",
        expr(f"explode(sequence(from_ms - from_ms % {DAY_MS}, to_ms - 1, {DAY_MS}L))"),
    )
    overlap_ms = expr(
        f"least(to_ms - day_ms, {DAY_MS}) - greatest(from_ms - day_ms, 0)"
    )
    totals = daily_spans.groupBy("task_id", "day_ms").agg(
        F.sum(overlap_ms).alias("observed_ms"),
        F.sum(when(col("is_alarm"), overlap_ms).otherwise(0)).alias("alarm_ms"),
    )
    return totals.withColumn(
        "availability", expr("(observed_ms - alarm_ms) / observed_ms")
    )
