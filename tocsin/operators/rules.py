"""Derive threshold rules from templates, merge them into a rule store and compute their validity intervals.

Each rule is a row. It applies to messages whose ``scope_field`` equals ``scope_value`` and matches those whose
``metric`` exceeds ``bound``. With ``keep_existing`` it skips messages that already have a detail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tocsin.functions.notices import template_detail
from tocsin.operators.lookups import join_lookup, estimate_row_bytes
from tocsin.operators.sequences import Sequences
from tocsin.session import BROADCAST_LIMIT_SETTING, get_int_setting

# The metric monitored for each task type, and the settings for rules derived from templates.
METRIC_BY_TASK_TYPE = {"HTTP": "dns_cost", "DNS": "time_cost"}
DEFAULT_METRIC = "jitter"
TEMPLATE_PRIORITY = 98
TEMPLATE_BOUND = 1.0
TYPE_SCOPED_BOUND = 0.0


def is_active() -> Column:
    """Return whether a template is active. Any ``delete_flag`` other than 0, including null, means inactive."""
    return expr("delete_flag <=> 0")


def template_metric() -> Column:
    """Return the name of the metric that a template monitors."""
    cases = " ".join(
        f"WHEN '{task_type}' THEN '{metric}'"
        for task_type, metric in METRIC_BY_TASK_TYPE.items()
    )
    return expr(f"CASE task_type_name {cases} ELSE '{DEFAULT_METRIC}' END")


def _rule_columns(
    scope_field: str, scope_value_col: str, bound: float, keep_existing: bool
) -> list[Column]:
    return [
        col("id").alias("rule_id"),
        lit(TEMPLATE_PRIORITY).alias("priority"),
        lit(scope_field).alias("scope_field"),
        col(scope_value_col).alias("scope_value"),
        template_metric().alias("metric"),
        lit(bound).alias("bound"),
        lit(keep_existing).alias("keep_existing"),
        template_detail("task_type_name", "id").alias("detail_template"),
    ]


def id_scoped_rule() -> list[Column]:
    """Return the columns of a template's standard rule, which applies to messages that reference its id."""
    return _rule_columns("alarm_id", "id", TEMPLATE_BOUND, keep_existing=True)


def id_scoped_rules(templates: DataFrame) -> DataFrame:
    """Return the standard rule for each active template."""
    return templates.filter(is_active()).select(*id_scoped_rule())


def type_scoped_rules(templates: DataFrame) -> DataFrame:
    """Return the alternative rule for each active template, which applies to all messages of its task type."""
    columns = _rule_columns(
        "task_type_name", "task_type_name", TYPE_SCOPED_BOUND, keep_existing=False
    )
    return templates.filter(is_active()).select(*columns)


def merge_template_scan(store: DataFrame, templates: DataFrame) -> DataFrame:
    """Upsert the rules of active templates with a new version, delete those of inactive ones and keep the rest.

    The templates are read once, so the result is consistent even if the source database changes concurrently.
    """
    version = (store.agg(F.max("rule_version")).collect()[0][0] or 0) + 1
    rule = struct(*id_scoped_rule(), lit(version).cast("bigint").alias("rule_version"))
    scanned = templates.select("id", when(is_active(), rule).alias("scanned"))
    stored = store.select(
        struct(*scanned.schema["scanned"].dataType.names).alias("stored")
    )
    joined = stored.join(scanned, col("stored.rule_id") == col("id"), "full")
    return (
        joined.selectExpr("if(id IS NULL, stored, scanned) AS rule")
        .filter("rule IS NOT NULL")
        .select("rule.*")
    )


def get_latest_rule(rules: DataFrame, order_col: str = "rule_version") -> DataFrame:
    """Return the rule with the highest ``order_col``, breaking ties by highest id. Empty if there are no rules."""
    return rules.orderBy(desc(order_col), desc("rule_id")).limit(1)


def _with_validity(
    versions: DataFrame, source: DataFrame, keys: list[str], time_col: str
) -> DataFrame:
    """Add validity intervals to versions selected from ``source``, from ``time_col`` to the key's next version, if any."""
    columns = {"valid_from": col(time_col), "_age": -unix_micros(time_col)}
    newest_first = Sequences.of(
        versions.withColumns(columns), keys, ["_age"], like=source.withColumns(columns)
    )
    return newest_first.look_back(
        1, lambda window: {"valid_to": lag(time_col).over(window)}
    ).rows.drop("_age")


def is_valid_at_arrival(valid_from: Column, valid_to: Column) -> Column:
    """Return whether a message arrived within ``[valid_from, valid_to)``. A null endpoint is unbounded."""
    arrival = col("received_at")
    return (valid_from.isNull() | (valid_from <= arrival)) & (
        valid_to.isNull() | (arrival < valid_to)
    )


def join_as_of_arrival(
    messages: DataFrame, versions: DataFrame, join_key: str
) -> DataFrame:
    """As-of join each message on ``join_key`` to the version that was valid at its arrival time, if any.

    Time is split into as many buckets as the average number of versions per key, and the bucket is added to the join
    key. Each message is then compared with about two versions regardless of history length, and version rows only double.
    """
    stats = (
        F.min(unix_micros("valid_to")),
        F.max(unix_micros("valid_to")),
        count("*"),
        count_distinct(join_key),
    )
    min_us, max_us, num_versions, num_keys, size_bytes = (
        value or 0
        for value in versions.select(*stats, F.sum(estimate_row_bytes())).first()
    )
    width_us = (max_us - min_us) * num_keys // max(num_versions, 1) + 1

    def to_bucket(time_col: str) -> Column:
        return expr(
            f"(greatest(least(unix_micros({time_col}), {max_us}L), {min_us}L) - {min_us}L) div {width_us}L"
        )

    bucketed_versions = versions.withColumn(
        "_bucket", explode(sequence(to_bucket("valid_from"), to_bucket("valid_to")))
    )
    can_broadcast = 3 * size_bytes <= get_int_setting(
        messages.sparkSession, BROADCAST_LIMIT_SETTING
    )
    bucketed_messages = messages.withColumn("_bucket", to_bucket("received_at"))
    is_valid = is_valid_at_arrival(col("valid_from"), col("valid_to"))
    return join_lookup(
        bucketed_messages,
        bucketed_versions,
        [join_key, "_bucket"],
        condition=is_valid,
        small=can_broadcast,
    ).drop("_bucket")


def filter_overlapping_versions(versions: DataFrame, messages: DataFrame) -> DataFrame:
    """Keep versions that overlap the arrival time range of ``messages``, so a long history does not slow a micro-batch."""
    time_range = messages.selectExpr(
        "unix_micros(min(received_at))", "unix_micros(max(received_at))"
    ).first()
    min_us, max_us = (timestamp or 0 for timestamp in time_range)
    return versions.filter(
        f"NOT (unix_micros(valid_from) > {max_us}L OR unix_micros(valid_to) <= {min_us}L) <=> true"
    )


def superseding_rule_versions(rules: DataFrame, time_col: str) -> DataFrame:
    """Add validity intervals where each rule supersedes all earlier ones. Timestamp ties go to the highest id."""
    deduplicated = (
        rules.groupBy(time_col)
        .agg(max_by(struct("*"), "rule_id").alias("rule"))
        .select("rule.*")
    )
    return _with_validity(deduplicated, rules, [], time_col)


def template_versions(scans: DataFrame, messages: DataFrame) -> DataFrame:
    """Add validity intervals to scanned templates. Each row is valid until the next scan containing that template.

    Only versions overlapping the arrival time range of ``messages`` are kept, so a long history does not slow a
    micro-batch.
    """
    min_us, max_us = messages.selectExpr(
        "unix_micros(min(received_at))", "unix_micros(max(received_at))"
    ).collect()[0]
    visible_scans = scans.filter(
        col("scanned_at") <= timestamp_micros(lit(max_us or 0))
    )
    versions = _with_validity(
        visible_scans.distinct(), visible_scans, ["id"], "scanned_at"
    )
    return versions.filter(
        isnull("valid_to") | (unix_micros("valid_to") > (min_us or 0))
    )


def rule_periods(scans: DataFrame) -> DataFrame:
    """Return one row per maximal interval in which a template was active with the same task type."""
    state = struct(
        is_active().alias("active"),
        when(is_active(), col("task_type_name")).alias("type"),
    )
    history = Sequences.of(scans.distinct(), ["id"], ["scanned_at"], like=scans)
    changes = history.look_back(
        1, lambda window: {"changed": ~state.eqNullSafe(lag(state).over(window))}
    )
    periods = _with_validity(
        changes.rows.filter("changed"), scans, ["id"], "scanned_at"
    ).filter(is_active())
    return periods.select(
        col("id").alias("rule_id"),
        "valid_from",
        "valid_to",
        "task_type_name",
        template_metric().alias("metric"),
    )


def store_versions(store: DataFrame, scans: DataFrame) -> DataFrame:
    """Build a rule store's version history from template scans. A stored rule is valid until its id is first scanned."""
    periods = rule_periods(scans).withColumnRenamed("rule_id", "id")
    scanned = periods.select(*id_scoped_rule(), "valid_from", "valid_to")
    first_scans = scans.groupBy(col("id").alias("rule_id")).agg(
        F.min("scanned_at").alias("valid_to")
    )
    return scanned.unionByName(
        store.join(first_scans, "rule_id", "left"), allowMissingColumns=True
    )


def folder_versions(files: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each rule file's version history. On timestamp ties, edits override files and the highest edit id wins."""
    revisions = edits.unionByName(files, allowMissingColumns=True)
    deduplicated = revisions.groupBy("file_name", "modified_at").agg(
        F.max(struct("edit_id", "body"))["body"].alias("body")
    )
    return _with_validity(deduplicated, revisions, ["file_name"], "modified_at").filter(
        "body IS NOT NULL"
    )
