"""Match messages against threshold rules.

A rule's scope is an equality predicate, so rules are hash-joined on the scope and each message is only evaluated
against a few candidates. Messages are not shuffled as long as the rules are small enough to broadcast.

Messages are either typed rows with one column per metric, or unnested uploads. For uploads, ``fields`` lets a rule
reference any key, and ``has_detail`` distinguishes a null detail from a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    posexplode_outer,
    sort_array,
    split,
    struct,
    when,
)

from tocsin.functions import json_fields
from tocsin.functions.notices import to_display_string, template_detail
from tocsin.functions.values import with_pushdown_barrier, exceeds, conditional_array
from tocsin.operators.lookups import join_lookup, estimate_row_bytes
from tocsin.operators.rules import (
    TEMPLATE_BOUND,
    is_valid_at_arrival,
    is_active,
    join_as_of_arrival,
    template_metric,
    type_scoped_rules,
)
from tocsin.session import BROADCAST_LIMIT_SETTING, get_int_setting
from tocsin.sources.schemas import METRICS

SCOPE_FIELDS = ("alarm_id", "task_type_name")

# Maximum rules per scope to evaluate with codegen. Above this, matching uses a slower, interpreted array filter.
_MAX_COMPILED_DEPTH = 8


def metric_value(messages: DataFrame, metric: Column) -> Column:
    """Return the message's value for the named metric, or null if it has none."""
    if "fields" in messages.columns:
        return json_fields.as_double(json_fields.field(col("fields"), metric))
    return coalesce(*[when(metric == name, col(name)) for name in METRICS])


def has_detail(messages: DataFrame) -> Column:
    """Check whether the probe itself raised an alarm."""
    return expr(
        "has_detail"
        if "has_detail" in messages.columns
        else "alarm_info_detail IS NOT NULL"
    )


def with_hits(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``hits``: the rules that match the message, sorted by descending priority and then by id.

    Each rule is evaluated against the original message. Rules with ``valid_from`` and ``valid_to`` only apply to
    messages received in that period.
    """
    if "detail_parts" not in rules.columns:
        rules = rules.withColumn("detail_parts", split("detail_template", r"\{id\}"))
    period_cols = [name for name in ("valid_from", "valid_to") if name in rules.columns]
    precedence = expr("-bigint(priority)").alias("precedence")
    rule_struct = struct(
        precedence,
        "rule_id",
        "metric",
        "bound",
        "keep_existing",
        "detail_parts",
        *period_cols,
    )

    def is_hit(rule: Column) -> Column:
        hit = ~(rule.keep_existing & has_detail(messages)) & exceeds(
            metric_value(messages, rule.metric), rule.bound
        )
        return (
            is_valid_at_arrival(rule.valid_from, rule.valid_to) & hit
            if period_cols
            else hit
        )

    max_rules_by_field, can_broadcast = _measure_scopes(rules)
    df, hits = messages, []
    for field, max_rules in max_rules_by_field.items():
        rules_col = f"_by_{field}"
        by_scope = rules.filter(col("scope_field") == field).groupBy(
            col("scope_value").alias(field)
        )
        df = join_lookup(
            df,
            by_scope.agg(collect_list(rule_struct).alias(rules_col)),
            [field],
            small=can_broadcast,
        )
        if max_rules > _MAX_COMPILED_DEPTH:
            hits.append(coalesce(F.filter(rules_col, is_hit), array()))
            continue
        # One projection per rule keeps each generated method small enough for JIT compilation.
        for index in range(max_rules):
            rule, hit_col = get(rules_col, index), f"{rules_col}_{index}"
            df = df.withColumn(
                hit_col,
                with_pushdown_barrier(conditional_array([(is_hit(rule), rule)])),
            )
            hits.append(col(hit_col))
    return df.select(
        *messages.columns,
        with_pushdown_barrier(sort_array(concat(*hits))).alias("hits"),
    )


def _measure_scopes(rules: DataFrame) -> tuple[dict[str, int], bool]:
    """Return the maximum rules per scope for each scope field in use, and whether all rules can be broadcast."""
    sized = rules.filter(col("scope_field").isin(*SCOPE_FIELDS)).withColumn(
        "bytes", estimate_row_bytes()
    )
    scopes = sized.groupBy("scope_field", "scope_value").agg(
        count("*").alias("rules"), F.sum("bytes").alias("bytes")
    )
    stats = sorted(
        scopes.groupBy("scope_field").agg(F.max("rules"), F.sum("bytes")).collect()
    )
    can_broadcast = sum(size for _, _, size in stats) <= get_int_setting(
        rules.sparkSession, BROADCAST_LIMIT_SETTING
    )
    return {field: max_rules for field, max_rules, _ in stats} or {
        SCOPE_FIELDS[0]: 1
    }, can_broadcast


def annotate_messages(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Annotate every message with ``is_alarm`` and the ``rule_id``, ``score`` and detail of its first hit."""
    return _apply_hit(
        with_hits(messages, rules).withColumn("hit", get("hits", 0)).drop("hits")
    )


def first_match(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per alarm, i.e. per message that matches a rule or already has a detail."""
    return annotate_messages(messages, rules).filter("is_alarm").drop("is_alarm")


def all_matches(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per message and hit, ranked by ``hit_rank``. Unmatched probe-raised alarms have no rule."""
    hits = (
        with_hits(messages, rules)
        .select("*", posexplode_outer("hits").alias("hit_rank", "hit"))
        .drop("hits")
    )
    return (
        _apply_hit(hits)
        .filter("is_alarm")
        .drop("is_alarm")
        .withColumn("hit_rank", col("hit_rank") + 1)
    )


def _apply_hit(messages: DataFrame) -> DataFrame:
    detail = call_function(
        "array_join", col("hit.detail_parts"), to_display_string("id")
    )
    return messages.withColumns(
        {
            "rule_id": col("hit.rule_id"),
            "score": metric_value(messages, col("hit.metric")),
            "alarm_info_detail": coalesce(detail, "alarm_info_detail"),
            "is_alarm": col("hit").isNotNull() | has_detail(messages),
        }
    ).drop("hit")


def match_by_type(messages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return one row per alarm under type-scoped rules, with ``hit_count`` and the lowest matching ``rule_id``.

    All rules of a type share the same predicate, so they are pre-aggregated into one row before the join.
    """
    per_type = type_scoped_rules(templates).groupBy(
        col("scope_value").alias("task_type_name"), "metric", "bound"
    )
    lookup = per_type.agg(
        count("*").alias("rule_count"),
        F.min(struct("rule_id", "detail_template")).alias("rule"),
    )
    hit = exceeds(metric_value(messages, col("metric")), col("bound"))
    alarms = join_lookup(messages, lookup, ["task_type_name"]).filter(
        hit | has_detail(messages)
    )
    return alarms.withColumns(
        {
            "rule_id": when(hit, col("rule.rule_id")),
            "hit_count": when(hit, col("rule_count")).otherwise(0),
            "alarm_info_detail": when(hit, col("rule.detail_template")).otherwise(
                col("alarm_info_detail")
            ),
        }
    ).drop("metric", "bound", "rule_count", "rule")


def match_templates(messages: DataFrame, templates: DataFrame) -> DataFrame:
    """Evaluate each message against the standard rule of the active template it references.

    Adds the template's ``metric`` and ``template_detail``, the message's ``value`` for that metric, ``is_hit``
    and ``is_alarm``. Templates with a validity period apply to messages received in it, and add ``valid_from``.
    Each message has at most one rule, so no arrays are needed and the whole match uses codegen.
    """
    period_cols = [
        name for name in ("valid_from", "valid_to") if name in templates.columns
    ]
    rules = templates.filter(is_active()).select(
        col("id").alias("alarm_id"),
        template_metric().alias("metric"),
        template_detail("task_type_name", "id").alias("template_detail"),
        *period_cols,
    )
    df = (
        join_as_of_arrival(messages, rules, "alarm_id")
        if period_cols
        else join_lookup(messages, rules, ["alarm_id"])
    )
    is_high = exceeds(col("value"), TEMPLATE_BOUND).eqNullSafe(True)
    return (
        df.withColumn("value", metric_value(messages, col("metric")))
        .withColumns(
            {
                "is_hit": is_high & ~has_detail(messages),
                "is_alarm": is_high | has_detail(messages),
            }
        )
        .drop("valid_to")
    )


def extract_measurements(messages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return messages with a non-null, non-NaN ``value`` for their active template's metric."""
    return match_templates(messages, templates).filter(
        "NOT isnan(value) AND value IS NOT NULL"
    )
