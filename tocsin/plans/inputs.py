"""Input DataFrames shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.functions.values import is_finite
from tocsin.operators.matching import extract_measurements
from tocsin.operators.uploads import distinct_records, parse_payloads
from tocsin.sources.tables import read_table


def parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated upload records with their parsed payload elements."""
    return parse_payloads(
        distinct_records(read_table(spark, data_dir, "upload_batches"))
    )


def timed_alarms(
    spark: SparkSession, data_dir: str, key: str = "alarm_id"
) -> DataFrame:
    """Return alarm feed rows with a non-null event time and ``key``."""
    return read_table(spark, data_dir, "alarm_feed").filter(
        f"{key} IS NOT NULL AND test_time IS NOT NULL"
    )


def time_strategy_alarms(
    spark: SparkSession, data_dir: str, key: str = "alarm_id"
) -> DataFrame:
    """Return timestamped alarms that use time-based escalation and have a valid threshold."""
    return timed_alarms(spark, data_dir, key).filter(
        "strategy = 'time' AND threshold >= 1"
    )


def count_strategy_alarms(
    spark: SparkSession, data_dir: str, key: str = "alarm_id"
) -> DataFrame:
    """Return timestamped alarms that use count-based escalation, with the columns needed to detect and label runs."""
    alarms = timed_alarms(spark, data_dir, key).filter("strategy = 'count'")
    return alarms.select("seq", "alarm_id", "task_id", "test_time", "interval_min")


def finite_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with a finite ``value`` for the metric of their active template."""
    messages = read_table(spark, data_dir, "probe_messages")
    templates = read_table(spark, data_dir, "alarm_templates")
    return extract_measurements(messages, templates).filter(is_finite("value"))
