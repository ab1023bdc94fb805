"""Queries that build, route, render and backfill alarm tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tocsin.functions.notices import alarm_line
from tocsin.operators.alarms import (
    ALARM_COLUMNS,
    reconcile_alarm_table,
    initial_alarm_table,
    generate_alarms,
    with_branch,
)
from tocsin.plans.outputs import Outputs
from tocsin.sinks.delivery import open_sink
from tocsin.sources.tables import read_table


def alarm_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match messages against the active templates and write each alarm with its strategy and default policy."""
    alarms = generate_alarms(
        read_table(spark, data_dir, "probe_messages"),
        read_table(spark, data_dir, "alarm_templates"),
    )
    return Outputs(spark, "alarm_records", output_dir).store(
        "alarms", alarms.select(*ALARM_COLUMNS)
    )


def route_by_strategy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write incoming alarms with all columns to time, count and unknown partitions, one per escalation job.

    A rerun on the same ``output_dir`` replaces all three atomically by publishing a new version.
    """
    routed = with_branch(read_table(spark, data_dir, "alarm_feed"))
    stored = Outputs(spark, "route_by_strategy", output_dir).store(
        "branches", routed, partition_by=["branch"]
    )
    return stored.select(
        "seq",
        "branch",
        "strategy",
        "task_id",
        "alarm_id",
        "test_time",
        "alarm_info_detail",
    )


def render_alarm_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sink: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Format each alarm as a log line, prefixed with ``label> `` if a label is given.

    The lines are written to a table, unless ``sink`` specifies an address supported by ``open_sink``.
    """
    line = concat(lit(f"{label}> "), alarm_line()) if label else alarm_line()
    lines = read_table(spark, data_dir, "alarm_feed").select("seq", line.alias("line"))
    if sink is None:
        return Outputs(spark, "render_alarm_lines", output_dir).store("lines", lines)
    open_sink(spark, sink).append(lines)
    return lines


def backfill_alarm_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile a stored alarm table with the current templates by inserting, updating and retracting alarms.

    If the table does not exist, it is first initialized using the templates from the earliest scan.
    """
    messages = read_table(spark, data_dir, "probe_messages")
    table = Outputs(spark, "backfill_alarm_table", output_dir).table("alarms")
    if table.latest_version() is None:
        scans = read_table(spark, data_dir, "template_scans")
        earliest_scan = scans.filter(
            col("scanned_at") == scans.select(F.min("scanned_at")).scalar()
        )
        table.publish(initial_alarm_table(messages, earliest_scan.distinct()))
    table.publish(
        reconcile_alarm_table(
            table.read(), messages, read_table(spark, data_dir, "alarm_templates")
        )
    )
    return table.read()
