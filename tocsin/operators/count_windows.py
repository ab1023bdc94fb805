"""Count-based windows over each key's last N alarms in arrival order, and escalation of alarm bursts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, expr, lit, struct

from tocsin.functions.values import MINUTE_MS, floor_div, is_finite
from tocsin.operators.rules import TEMPLATE_BOUND
from tocsin.operators.sequences import Sequences


def sliding_frames(
    alarms: DataFrame, keys: Sequence[str], size: int, columns: Sequence[str]
) -> Sequences:
    """Add ``frame``: the ``seq`` and ``columns`` of each alarm and up to ``size - 1`` preceding ones, oldest first."""
    if size < 1:
        raise ValueError(f"a count window must hold at least one alarm, not {size}")
    frame = collect_list(struct("seq", *columns))
    sequences = Sequences.of(alarms, keys, ["seq"])
    return sequences.look_back(
        size - 1, lambda window: {"frame": frame.over(window.rowsBetween(1 - size, 0))}
    )


def tumbling_frames(
    alarms: DataFrame, keys: Sequence[str], size: int, columns: Sequence[str]
) -> DataFrame:
    """Return one row per complete tumbling window of ``size`` alarms: its last alarm, ``frame`` and ``block_no``."""
    numbered = sliding_frames(alarms, keys, size, columns).numbered("position").rows
    return numbered.filter(f"position % {size} = 0").withColumn(
        "block_no", expr(f"position div {size}")
    )


def filter_complete_runs(
    frames: DataFrame, run: Column, length: Column | int, interval_min: Column | int
) -> DataFrame:
    """Keep the frames whose ``run`` has ``length`` alarms within ``length + 1`` reporting intervals.

    Adds ``run`` and ``span_ms``, the last ``test_time`` minus the first. Alarms may arrive out of order, so the
    span can be negative, which counts as within the limit. ``interval_min`` may reference ``run``.
    """
    span = expr(
        "try_subtract(try_element_at(run, -1).test_time, get(run, 0).test_time)"
    )
    complete_runs = (
        frames.withColumn("run", run)
        .filter(F.size("run") == length)
        .withColumn("span_ms", span)
    )
    # Divide the span instead of multiplying the interval to avoid overflow.
    minutes_per_interval = floor_div(
        col("span_ms"), (lit(length).cast("bigint") + 1) * MINUTE_MS
    )
    return complete_runs.filter(minutes_per_interval < interval_min)


def first_alarm_interval() -> Column:
    """Return the reporting interval of the first alarm in ``run``."""
    return expr("get(run, 0).interval_min")


def filter_finite_scores(alarms: DataFrame, key: str) -> DataFrame:
    """Keep the alarms eligible for a moving score: those with a non-null key and a finite score."""
    return alarms.filter(col(key).isNotNull() & is_finite("score")).select(
        "seq", key, "score"
    )


def with_mean_score(frames: DataFrame) -> DataFrame:
    """Add the ``first_seq``, ``sample_count`` and ``mean_score`` of each frame."""
    mean_template = "aggregate(frame.score, 0D, (total, score) -> total + score / {0}) / size(frame) * {0}"
    unscaled = mean_template.format("1D")
    scaled = mean_template.format(f"{2**32}D")
    return frames.selectExpr(
        "*",
        "frame[0].seq AS first_seq",
        "bigint(size(frame)) AS sample_count",
        # Scores whose sum could overflow are scaled down first.
        f"if(greatest(array_max(frame.score), -array_min(frame.score)) < 1e290, {unscaled}, {scaled}) AS mean_score",
    )


def find_failure_runs(
    measurements: DataFrame, min_length: int = 3, threshold: float = TEMPLATE_BOUND
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive measurements above ``threshold``, per task in event-time order.

    Unlike a run of alarms, a failure run is ended and cleared by a healthy measurement.
    """
    flagged = measurements.select(
        "id", "test_time", "seq", "value", (col("value") > threshold).alias("high")
    )
    n_high = F.sum(col("high").cast("int"))
    labelled = (
        Sequences.of(flagged, ["id"], ["test_time", "seq"])
        .look_back(
            min_length - 1,
            lambda window: {
                "recent_highs": n_high.over(window.rowsBetween(1 - min_length, 0))
            },
        )
        .running_max(
            "last_healthy",
            expr("if(high, NULL, struct(test_time, seq))"),
            include_own=False,
        )
    )
    runs = labelled.rows.groupBy("id", "last_healthy").agg(
        expr("min(struct(test_time, seq)) AS opener"),
        expr(f"min(test_time) FILTER (WHERE recent_highs = {min_length}) AS raised_ms"),
        expr("min(test_time) FILTER (WHERE NOT high) AS cleared_ms"),
        count_if("high").alias("run_length"),
        F.max("value").alias("peak"),
    )
    return runs.filter(col("run_length") >= min_length).selectExpr(
        "id AS task_id",
        "opener.seq AS first_seq",
        "opener.test_time AS start_ms",
        "raised_ms",
        "cleared_ms",
        "run_length",
        "peak",
    )
