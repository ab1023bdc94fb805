"""Propose a bound per template by sigma clipping: iteratively drop outliers above the mean until none remain.

A naive implementation scans the data on every iteration. The retained values are always those below some cutoff,
so a single pass aggregates them into narrow logarithmic histogram bins (the ``cell`` column) and the iterations
run on the histogram. This is exact as long as the cutoff falls between bins. When it falls inside a bin, only that
bin is re-aggregated up to the cutoff, from a materialized copy of the upper tail that costs one extra pass in total.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, log2, var_pop

from tocsin.operators.lookups import fits_broadcast, join_lookup
from tocsin.session import materialize

SIGMAS = 3
TOLERANCE = 1e-9
MAX_STEPS = 30
MIN_VALUES = 30

_RESULT_SCHEMA = (
    "alarm_id string, value_count bigint, kept_count bigint, rounds int, normal_mean double, proposed_bound double, "
    "ceiling double, tail_from double"
)


def _clip_histogram(cells: pd.DataFrame) -> pd.DataFrame:
    """Sigma-clip one template's histogram, stopping early if a cutoff falls inside a bin.

    ``ceiling`` holds that cutoff, or null when the result is final. ``tail_from`` is set well below the limit that
    clipping would reach if every bin containing a cutoff were dropped entirely.
    """
    cells = cells.sort_values("low")
    counts = cells["n"].to_numpy()
    means, variances, lows, highs = (
        cells[["mean", "variance", "low", "high"]].to_numpy().T
    )

    def compute_mean_and_limit(num_bins: int) -> tuple[float, float]:
        mean = np.average(means[:num_bins], weights=counts[:num_bins])
        variance = np.average(
            variances[:num_bins] + (means[:num_bins] - mean) ** 2,
            weights=counts[:num_bins],
        )
        return mean, mean + SIGMAS * np.sqrt(variance)

    steps, num_bins, ceiling, tail_from = (
        int(cells["rounds"].iloc[0]),
        len(cells),
        None,
        None,
    )
    while ceiling is None:
        mean, limit = compute_mean_and_limit(num_bins)
        cutoff = max(limit + TOLERANCE, lows[0])
        if steps == MAX_STEPS or not highs[num_bins - 1] > cutoff:
            break
        steps += 1
        num_bins = np.searchsorted(lows, cutoff, side="right")
        ceiling = cutoff if highs[num_bins - 1] > cutoff else None
    if ceiling is not None:
        min_limit = ceiling
        for _ in range(MAX_STEPS):
            clipped_mean, min_limit = compute_mean_and_limit(
                max(1, np.searchsorted(highs, min(min_limit, ceiling), side="right"))
            )
        tail_from = min(ceiling, min_limit - (min_limit - clipped_mean) / SIGMAS)
    value_count = cells["value_count"].iloc[0] or counts.sum()
    result = [
        cells["alarm_id"].iloc[0],
        value_count,
        counts[:num_bins].sum(),
        steps,
        mean,
        limit,
        ceiling,
        tail_from,
    ]
    return pd.DataFrame([result])


def _aggregate_bins(measurements: DataFrame) -> DataFrame:
    return measurements.groupBy("alarm_id", "cell").agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def compute_sigma_clip_bounds(
    measurements: DataFrame, bins_per_doubling: int = 8192
) -> DataFrame:
    """Sigma-clip ``value`` per ``alarm_id`` with at least ``MIN_VALUES`` rows. Values must be finite and positive."""

    def to_bin(col_name: str) -> Column:
        return floor(log2(col_name) * bins_per_doubling)

    measurements = measurements.select(
        "alarm_id", "value", to_bin("value").alias("cell")
    )
    bins = materialize(_aggregate_bins(measurements))
    remaining = bins.selectExpr("*", "0L AS value_count", "0 AS rounds")
    tail, tail_bounds, results = None, None, []
    while True:
        clipped = remaining.groupBy("alarm_id").applyInPandas(
            _clip_histogram, _RESULT_SCHEMA
        )
        clipped = materialize(clipped.where(col("value_count") >= MIN_VALUES))
        results.append(clipped.where("ceiling IS NULL").drop("ceiling", "tail_from"))
        pending = clipped.where("ceiling IS NOT NULL").drop(
            "kept_count", "normal_mean", "proposed_bound"
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, results)
        can_broadcast = fits_broadcast(pending)
        join_pending = partial(
            join_lookup,
            lookup=pending,
            keys=["alarm_id"],
            how="inner",
            small=can_broadcast,
        )
        # Materialize a longer tail if a cutoff drops below the range already stored.
        if (
            tail is None
            or not join_pending(tail_bounds).where("ceiling < stored_from").isEmpty()
        ):
            tail_rows = join_pending(measurements).where(
                col("cell") >= to_bin("tail_from")
            )
            tail = materialize(tail_rows.select(measurements.columns))
            tail_bounds = pending.selectExpr("alarm_id", "tail_from AS stored_from")
        boundary_rows = join_pending(tail).where(
            (col("cell") == to_bin("ceiling")) & expr("value <= ceiling")
        )
        remaining = (
            join_pending(bins)
            .where(col("cell") < to_bin("ceiling"))
            .union(join_pending(_aggregate_bins(boundary_rows)))
        )
