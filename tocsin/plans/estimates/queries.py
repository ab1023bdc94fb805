"""Queries for statistical estimation and machine learning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from tocsin.analysis import baselines, clusters, forecast, next_alarm, sketches
from tocsin.analysis.clipping import compute_sigma_clip_bounds
from tocsin.functions.values import DAY_MS
from tocsin.jobs import alarm_feed
from tocsin.jobs.definition import run_backlog
from tocsin.plans.inputs import finite_measurements
from tocsin.plans.outputs import Outputs
from tocsin.session import materialize, create_small_table
from tocsin.sources.tables import read_table


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of every metric per template, as a basis for choosing bounds."""
    return sketches.metric_quantiles(read_table(spark, data_dir, "probe_messages"))


def approx_alarming_tasks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and rolling 7-day distinct counts of alarming tasks per template, using daily sketches."""
    alarms = read_table(spark, data_dir, "alarm_feed").filter(
        "alarm_id IS NOT NULL AND task_id IS NOT NULL"
    )
    daily = Outputs(spark, "approx_alarming_tasks", output_dir).store(
        "sketches", sketches.daily_task_sketches(alarms)
    )
    for name, days in {"day_tasks": 1, "week_tasks": 7}.items():
        daily = sketches.with_rolling_distinct_tasks(daily, name, days)
    return daily.drop("tasks")


def approx_frequent_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy hitters (tasks raising at least 0.1% of all alarms) on a stream with a fixed number of counters."""
    return run_backlog(spark, data_dir, alarm_feed.frequent_tasks)


def clipped_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a bound per template: the mean plus three standard deviations after sigma-clipping outliers."""
    return compute_sigma_clip_bounds(
        finite_measurements(spark, data_dir)
        .filter("value > 0")
        .select("alarm_id", "value")
    )


def learned_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each measurement against its template's time-of-day baseline."""
    measurements = finite_measurements(spark, data_dir).filter(
        "test_time > 0 AND value > 0"
    )
    fitted = Outputs(spark, "learned_anomaly_scores", output_dir).store(
        "baselines", baselines.fit_baselines(measurements)
    )
    return baselines.score_values(measurements, fitted).select(
        "seq", "alarm_id", "expected", "score"
    )


def next_alarm_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict whether a task's next measurement will be high, scoring the last 24 hours and training on earlier data."""
    max_received_us = (
        read_table(spark, data_dir, "probe_messages")
        .selectExpr("unix_micros(max(received_at))")
        .collect()[0][0]
    )
    cutoff = timestamp_micros(lit((max_received_us or 0) - DAY_MS * 1000))
    examples = materialize(
        next_alarm.build_examples(
            finite_measurements(spark, data_dir).filter("id IS NOT NULL")
        )
    )
    outputs = Outputs(spark, "next_alarm_model", output_dir)
    model = outputs.store(
        "model", next_alarm.train(examples.filter(col("next_received_at") < cutoff))
    )
    held_out = examples.filter(col("received_at") >= cutoff)
    predictions = outputs.store("predictions", next_alarm.predict(held_out, model))
    outputs.store("held_out_error", next_alarm.prediction_error(predictions))
    return predictions.select("seq", "id", "is_high", "next_high", "probability")


def task_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group tasks into four clusters by their rates of high values and state changes, numbered from least noisy."""
    features = materialize(
        clusters.compute_task_features(
            finite_measurements(spark, data_dir).filter("id IS NOT NULL")
        )
    )
    centroids = clusters.fit_centroids(features, clusters=4)
    rows = [(cluster_no, *centroid) for cluster_no, centroid in enumerate(centroids)]
    centroids_df = create_small_table(
        spark, rows, "cluster_no int, high_share double, flip_share double"
    )
    Outputs(spark, "task_clusters", output_dir).store("centres", centroids_df)
    return features.withColumn(
        "cluster_no", clusters.nearest_centroid(centroids)["cluster_no"]
    )


def alarm_volume_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each template's hourly alarm counts for the last day from earlier days, and write the forecast error."""
    alarms = read_table(spark, data_dir, "alarm_feed").filter("alarm_id IS NOT NULL")
    counts = materialize(forecast.hourly_counts(alarms))
    outputs = Outputs(spark, "alarm_volume_forecast", output_dir)
    forecasts = outputs.store("forecasts", forecast.forecast_last_day(counts))
    outputs.store("held_out_error", forecast.forecast_error(forecasts))
    return forecasts.select("alarm_id", "hour_of_day", "actual", "forecast")
