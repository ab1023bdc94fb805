"""Queries that import, derive and audit rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tocsin.operators.rules import id_scoped_rules, rule_periods, type_scoped_rules
from tocsin.plans.outputs import Outputs
from tocsin.sources.tables import read_table


def rules_id_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the standard rule set, in which each active template applies to messages that reference its ID."""
    return id_scoped_rules(read_table(spark, data_dir, "alarm_templates"))


def rules_type_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the alternative rule set, in which each active template applies to all messages of its task type."""
    return type_scoped_rules(read_table(spark, data_dir, "alarm_templates"))


def rule_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store a history table of rule validity periods from archived template scans."""
    periods = rule_periods(read_table(spark, data_dir, "template_scans"))
    return Outputs(spark, "rule_history", output_dir).store("rule_history", periods)
