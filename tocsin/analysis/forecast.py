"""Forecast each template's hourly alarm counts one day ahead.

Alarms are bursty, so per-template hourly means are noisy. Each mean is blended with a pooled estimate: the
template's daily volume distributed by the hourly profile of all templates. The per-template mean is weighted by
the fraction of its squared deviation from that estimate that noise does not explain (James-Stein shrinkage).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, pmod, try_divide

from tocsin.functions.values import epoch_hour, floor_div


def hourly_counts(alarms: DataFrame) -> DataFrame:
    """Count alarms per template, UTC ``day`` since the epoch and ``hour_of_day``."""
    hour = epoch_hour("received_at")
    return alarms.groupBy(
        "alarm_id",
        floor_div(hour, 24).alias("day"),
        pmod(hour, 24).cast("int").alias("hour_of_day"),
    ).count()


def forecast_day(history: DataFrame, days: int) -> DataFrame:
    """Compute each template's hourly ``forecast`` and ``own_mean`` from ``days`` calendar days of hourly counts."""
    observed = history.selectExpr("alarm_id", "hour_of_day", "double(count) AS count")
    zero_counts = (
        history.select("alarm_id")
        .distinct()
        .selectExpr("*", "explode(sequence(0, 23))", "0D")
    )
    by_hour = observed.union(zero_counts).groupBy("alarm_id", "hour_of_day")
    means = by_hour.agg(
        expr(f"sum(count) / {days} AS own_mean"),
        expr(
            f"(sum(count * count) - pow(sum(count), 2) / {days}) / {days * max(days - 1, 1)} AS noise"
        ),
    )
    totals = dict(history.groupBy("hour_of_day").sum("count").collect())
    profile = lit(
        [totals.get(hour, 0) / (sum(totals.values()) or 1) for hour in range(24)]
    )

    window = Window.partitionBy("alarm_id")
    own_mean = col("own_mean")
    pooled = col("pooled")
    shrinkage = try_divide(
        F.sum("noise").over(window), F.sum((own_mean - pooled) ** 2).over(window)
    )
    weight = least(greatest(1 - shrinkage, lit(0.0)), lit(1.0))
    estimates = means.withColumn(
        "pooled", F.sum(own_mean).over(window) * profile[col("hour_of_day")]
    )
    return estimates.select(
        "alarm_id",
        "hour_of_day",
        (weight * own_mean + (1 - weight) * pooled).alias("forecast"),
        own_mean,
    )


def forecast_last_day(counts: DataFrame) -> DataFrame:
    """Hold out the last day, forecast it from the preceding days, and join its ``actual`` counts."""
    first_day, last_day = counts.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), 0)"
    ).collect()[0]
    forecasts = forecast_day(
        counts.filter(col("day") < last_day), max(last_day - first_day, 1)
    )
    actuals = counts.filter(col("day") == last_day).selectExpr(
        "alarm_id", "hour_of_day", "count AS actual"
    )
    return forecasts.join(actuals, ["alarm_id", "hour_of_day"], "left").fillna(
        {"actual": 0}
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Compute the mean squared error of the forecast and of the baseline, each template's hourly mean."""
    return forecasts.selectExpr(
        "count(*) AS examples",
        "avg(pow(forecast - actual, 2)) AS model_error",
        "avg(pow(own_mean - actual, 2)) AS baseline_error",
    )
