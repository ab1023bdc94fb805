"""Predict whether a task's next measurement will exceed its bound.

The model is a Markov chain: it estimates the probability that the next measurement is high, given the pattern of
the task's last three. To avoid overfitting rare patterns, estimates are smoothed towards a prior conditioned only
on the latest measurement. Training is a single aggregation, and the model is a small lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lag,
    struct,
    try_element_at,
)

from tocsin.operators.lookups import join_lookup
from tocsin.operators.rules import TEMPLATE_BOUND
from tocsin.operators.sequences import Sequences

PATTERN_LENGTH = 3
PRIOR_EXAMPLES = 50


def build_examples(measurements: DataFrame) -> DataFrame:
    """Build one labelled example per measurement, excluding each task's last measurement.

    ``pattern`` encodes the recent measurements up to and including the current one, oldest first, e.g. ``011``.
    Only ``next_high`` and ``next_received_at`` come from the next measurement.
    """
    flagged = measurements.select(
        "id", "seq", "received_at", (col("value") > TEMPLATE_BOUND).alias("is_high")
    )

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        bit = expr("if(is_high, '1', '0')")
        lagged_bits = [
            lag(bit, offset).over(window) for offset in range(PATTERN_LENGTH, 0, -1)
        ]
        example = lag(struct("seq", "received_at", "is_high")).over(window)
        return {"pattern": concat_ws("", *lagged_bits), "example": example}

    with_lags = (
        Sequences.of(flagged, ["id"], ["seq"])
        .look_back(PATTERN_LENGTH, build_lag_features)
        .rows
    )
    return with_lags.filter("example IS NOT NULL").selectExpr(
        "id",
        "example.*",
        "pattern",
        "is_high AS next_high",
        "received_at AS next_received_at",
    )


def train(examples: DataFrame) -> DataFrame:
    """Estimate the probability of ``next_high`` per ``is_high`` value, both ``overall`` and smoothed ``by_pattern``."""
    counts = examples.groupBy("is_high", "pattern").agg(
        count("*").alias("seen"), count_if("next_high").alias("high")
    )
    state_window = Window.partitionBy("is_high")
    with_prior = counts.withColumn(
        "overall", F.sum("high").over(state_window) / F.sum("seen").over(state_window)
    )
    smoothed_probability = (
        f"(high + {PRIOR_EXAMPLES} * overall) / (seen + {PRIOR_EXAMPLES})"
    )
    return with_prior.groupBy("is_high", "overall").agg(
        expr(
            f"map_from_entries(collect_list(struct(pattern, {smoothed_probability}))) AS by_pattern"
        )
    )


def predict(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``probability`` that the next value is high, and the ``overall`` prior, which ignores the pattern."""
    joined = join_lookup(examples, model, ["is_high"]).fillna({"overall": 0.5})
    probability = coalesce(try_element_at("by_pattern", "pattern"), "overall")
    return joined.withColumn("probability", probability).drop("by_pattern")


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error (Brier score) of the model and of the baseline, the ``overall`` prior."""
    return predictions.selectExpr(
        "count(*) AS examples",
        "avg(pow(probability - int(next_high), 2)) AS model_error",
        "avg(pow(overall - int(next_high), 2)) AS baseline_error",
    )
