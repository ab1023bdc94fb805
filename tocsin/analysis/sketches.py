"""Mergeable, bounded-size sketches for quantiles, distinct counts and frequent items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    unix_date,
    xxhash64,
)

from tocsin.functions.values import is_finite, utc_date
from tocsin.sources.schemas import METRICS

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_QUANTILE_ACCURACY = 5_000  # Relative rank error is about 1 / accuracy
_HLL_BITS = 14  # 0.8% standard error, at most 16 kB per sketch


def metric_quantiles(messages: DataFrame) -> DataFrame:
    """Compute the exact count and approximate p50, p95 and p99 of finite values per template and metric."""
    values = messages.filter("alarm_id IS NOT NULL").unpivot(
        "alarm_id", list(METRICS), "metric", "value"
    )
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        values.filter(is_finite("value"))
        .groupBy("alarm_id", "metric")
        .agg(count("*").alias("value_count"), *quantile_cols)
    )


def daily_task_sketches(alarms: DataFrame) -> DataFrame:
    """Compute the alarm count and a HyperLogLog sketch of task IDs per template and UTC day."""
    # Hash the ID first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("task_id"), _HLL_BITS)
    by_day = alarms.groupBy("alarm_id", utc_date("received_at").alias("received_day"))
    return by_day.agg(count("*").alias("alarm_count"), sketch.alias("tasks"))


def with_rolling_distinct_tasks(
    sketches: DataFrame, output_col: str, days: int
) -> DataFrame:
    """Add the approximate distinct task count over the trailing ``days`` calendar days, including the row's day."""
    window = (
        Window.partitionBy("alarm_id")
        .orderBy(unix_date("received_day"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.withColumn(
        output_col, hll_sketch_estimate(hll_union_agg("tasks").over(window))
    )


def merge_frequent_counts(
    summary: DataFrame | None, df: DataFrame, item_col: str, capacity: int
) -> DataFrame:
    """Merge ``df`` into a single-row Misra-Gries summary with at most ``capacity`` counters.

    Each counter underestimates the true count by at most ``undercount``, which stays below ``total / capacity``
    regardless of merge order (Agarwal et al., "Mergeable summaries", 2012).
    """
    counts = df.selectExpr(f"{item_col} AS item", "1L AS count")
    total, undercount = df.count(), 0
    if summary is not None:
        previous = summary.select("total", "undercount").collect()[0]
        total = total + previous.total
        undercount = previous.undercount
        counts = counts.unionByName(summary.select(inline("counters")))
    top_items = (
        counts.groupBy("item")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"))
        .limit(capacity + 1)
    )
    collected = top_items.selectExpr(
        "collect_list(struct(item, count)) AS counters",
        f"if(count(*) > {capacity}, min(count), 0) AS excess",
    )
    decrement_expr = "transform(counters, counter -> struct(counter.item, counter.count - excess AS count))"
    return collected.selectExpr(
        f"{total}L AS total",
        f"{undercount}L + excess AS undercount",
        f"filter({decrement_expr}, counter -> counter.count > 0) AS counters",
    )


def frequent_items(summary: DataFrame, min_support: float) -> DataFrame:
    """Return (item, count, total) for each item whose true share of all rows may be at least ``min_support``."""
    counters = summary.select("total", "undercount", inline("counters"))
    return counters.filter(f"count + undercount >= total * {min_support}").select(
        "item", "count", "total"
    )
