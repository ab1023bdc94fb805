"""Fit a daily seasonal baseline per template and score measurements against it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, cos, covar_pop, expr, ln, sin, var_pop

from tocsin.functions.values import DAY_MS, HOUR_MS
from tocsin.operators.lookups import join_lookup

MIN_HOURS = 6


def _with_time_of_day_features(measurements: DataFrame) -> DataFrame:
    angle = 2 * math.pi * (col("test_time") % DAY_MS) / DAY_MS
    return measurements.withColumns({"sine": sin(angle), "cosine": cos(angle)})


def fit_baselines(measurements: DataFrame) -> DataFrame:
    """Fit ``ln(value) = level + sine_weight * sin(angle) + cosine_weight * cos(angle)`` per template.

    The angle encodes the time of day. Least squares has a closed-form solution in terms of the covariances, so a
    single aggregation fits all templates. Templates observed in fewer than ``MIN_HOURS`` distinct hours of the day
    are excluded because their seasonality cannot be estimated reliably.
    """
    moments = (
        _with_time_of_day_features(measurements)
        .withColumn("y", ln("value"))
        .groupBy("alarm_id")
        .agg(
            expr(
                f"bit_count(bit_or(shiftleft(1, int(test_time % {DAY_MS} div {HOUR_MS})))) AS hours"
            ),
            *[avg(name).alias(name) for name in ("y", "sine", "cosine")],
            var_pop("sine").alias("ss"),
            var_pop("cosine").alias("cc"),
            covar_pop("sine", "cosine").alias("sc"),
            covar_pop("sine", "y").alias("sy"),
            covar_pop("cosine", "y").alias("cy"),
        )
    )
    return moments.filter(col("hours") >= MIN_HOURS).selectExpr(
        "alarm_id",
        "(sy * cc - cy * sc) / (ss * cc - sc * sc) AS sine_weight",
        "(cy * ss - sy * sc) / (ss * cc - sc * sc) AS cosine_weight",
        "y - sine_weight * sine - cosine_weight * cosine AS level",
    )


def score_values(measurements: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add the ``expected`` value for each measurement's time of day, and ``score`` as ``value / expected``."""
    expected = expr("exp(level + sine_weight * sine + cosine_weight * cosine)")
    joined = join_lookup(
        _with_time_of_day_features(measurements), baselines, ["alarm_id"], "inner"
    )
    return joined.select(
        *measurements.columns,
        expected.alias("expected"),
        (col("value") / expected).alias("score"),
    )
