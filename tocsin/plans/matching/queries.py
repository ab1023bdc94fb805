"""Queries that match stored messages against rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.operators.custom_rules import (
    match_rules,
    validate_rules,
    write_skipping_faulty_rules,
)
from tocsin.operators.matching import (
    all_matches,
    annotate_messages,
    first_match,
    match_by_type,
)
from tocsin.operators.rules import get_latest_rule
from tocsin.plans.inputs import parsed_uploads
from tocsin.plans.outputs import Outputs
from tocsin.session import create_small_table
from tocsin.sources.tables import read_table


def match_first_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise at most one alarm per message, from the highest-priority stored rule that matches it."""
    alarms = first_match(
        read_table(spark, data_dir, "probe_messages"),
        read_table(spark, data_dir, "stored_rules"),
    )
    return alarms.select(
        "seq", "id", "alarm_id", "rule_id", "score", "alarm_info_detail"
    )


def match_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored rules that match each message, ranked by precedence."""
    matches = all_matches(
        read_table(spark, data_dir, "probe_messages"),
        read_table(spark, data_dir, "stored_rules"),
    )
    return matches.filter("rule_id IS NOT NULL").select(
        "seq", "rule_id", "hit_rank", "score", "alarm_info_detail"
    )


def match_type_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match messages against type-scoped rules. The first match overwrites any existing alarm detail."""
    messages = read_table(spark, data_dir, "probe_messages")
    templates = read_table(spark, data_dir, "alarm_templates")
    return match_by_type(messages, templates).select(
        "seq", "alarm_id", "rule_id", "hit_count", "alarm_info_detail"
    )


def annotate_latest_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages, annotating those that match the latest stored rule."""
    rule = get_latest_rule(read_table(spark, data_dir, "stored_rules"))
    annotated = annotate_messages(read_table(spark, data_dir, "probe_messages"), rule)
    return annotated.select(
        "seq",
        "id",
        "task_type_name",
        "alarm_id",
        "rule_id",
        "alarm_info_detail",
        "is_alarm",
    )


def match_custom_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply user-defined SQL rules. Invalid rules are skipped and stored with their rejection reason."""
    messages = read_table(spark, data_dir, "probe_messages")
    rules = validate_rules(read_table(spark, data_dir, "custom_rules"), messages)
    outputs = Outputs(spark, "match_custom_rules", output_dir)
    matches_table = outputs.table("matches")
    columns = ("seq", "rule_id", "alarm_info_detail")
    invalid_rules = write_skipping_faulty_rules(
        messages,
        rules,
        lambda valid_rules: matches_table.publish(
            match_rules(messages, valid_rules).select(*columns)
        ),
    )
    outputs.store(
        "unusable_rules",
        create_small_table(spark, invalid_rules, "rule_id string, reason string"),
    )
    return matches_table.read()
