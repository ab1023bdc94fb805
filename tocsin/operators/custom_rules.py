"""User-defined rules written as SQL expressions over a message, parsed and compiled by Spark."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    expr,
    first,
    get,
    greatest,
    length,
    lit,
    nanvl,
    size,
    when,
)

from tocsin.functions.values import with_pushdown_barrier, conditional_array
from tocsin.session import overridden
from tocsin.sources.schemas import METRICS

# With ANSI mode off, an invalid cast or division by zero yields null (no hit) instead of failing the job.
NON_ANSI_CONF = {"spark.sql.ansi.enabled": "false"}

# Limit the rules per expression to keep generated methods small enough for JIT compilation.
_RULES_PER_STEP = 10
# Longer expressions cannot fit in a JVM method, so they are reported without collecting their SQL to the driver.
_MAX_SQL_CHARS = 2**20

_LITERAL_OR_COMMENT = re.compile(
    r"""\br'[^']*'|\br"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/""",
    re.DOTALL | re.IGNORECASE,
)
# Valid Spark SQL that is rejected because it reads data outside the message, uses the current time or raises errors.
_DISALLOWED_SQL_PATTERN = re.compile(
    r"\(\s*from\b|\b(?:select|table|values|identifier|raise_error|assert_true|now|curdate|localtimestamp"
    r"|current_\w+|session_user|user|_metadata)\b|\bunix_timestamp\W*\(\s*\)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class CustomRule:
    """A user-defined rule. ``fault`` holds its validation or runtime error, or None if the rule is valid."""

    rule_id: str
    condition_sql: str | None
    detail_sql: str | None
    fault: str | None


@contextmanager
def _suppress_error_logging() -> Iterator[None]:
    """Suppress PySpark's stack trace logging for faulty rules, which are reported separately."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    was_disabled, logger.disabled = logger.disabled, True
    try:
        yield
    finally:
        logger.disabled = was_disabled


def find_expression_fault(
    df: DataFrame, sql: str | None, expected_type: str
) -> str | None:
    """Return an error message, or None if ``sql`` is a deterministic row-level expression of the expected type."""
    if not sql or not sql.strip():
        return "is missing"
    if disallowed := _DISALLOWED_SQL_PATTERN.search(_LITERAL_OR_COMMENT.sub(" ", sql)):
        return f"may not use {disallowed.group()}"
    try:
        # Wrapping in an aggregate makes Spark reject nondeterministic, aggregate, window and generator expressions.
        with _suppress_error_logging():
            actual_type = df.select(first(expr(sql)), first(_expression(sql))).dtypes[
                0
            ][1]
    except PySparkException as error:
        return f"is invalid: {error.getCondition() or type(error).__name__}"
    return (
        None
        if actual_type == expected_type
        else f"is {actual_type}, not {expected_type}"
    )


def _expression(sql: str) -> Column:
    """Parse ``sql`` in parentheses so that a trailing identifier is a syntax error rather than an alias."""
    return expr(f"({sql}\n)")


def validate_rules(
    rules: DataFrame, messages: DataFrame, known: Sequence[CustomRule] = ()
) -> list[CustomRule]:
    """Validate each rule against the schema of ``messages`` and return all rules in precedence order.

    ``known`` holds cached results from an earlier call; those expressions are not revalidated.
    """
    too_long = (
        greatest(length("condition_sql"), length("detail_sql")) > _MAX_SQL_CHARS
    ).eqNullSafe(True)
    sql_columns = {
        name: when(~too_long, col(name)) for name in ("condition_sql", "detail_sql")
    }
    rows = rules.withColumns({**sql_columns, "too_long": too_long}).collect()
    rows.sort(
        key=lambda rule: (rule.priority is None, -(rule.priority or 0), rule.rule_id)
    )
    cached_faults = {
        (rule.condition_sql, rule.detail_sql): rule.fault
        for rule in known
        if rule.condition_sql
    }

    def find_rule_fault(rule: Row) -> str | None:
        if rule.too_long:
            return f"is longer than {_MAX_SQL_CHARS} characters"
        if (rule.condition_sql, rule.detail_sql) in cached_faults:
            return cached_faults[rule.condition_sql, rule.detail_sql]
        if fault := find_expression_fault(messages, rule.condition_sql, "boolean"):
            return f"condition {fault}"
        return (
            f"detail {fault}"
            if (fault := find_expression_fault(messages, rule.detail_sql, "string"))
            else None
        )

    with overridden(messages.sparkSession, NON_ANSI_CONF):
        return [
            CustomRule(
                rule.rule_id, rule.condition_sql, rule.detail_sql, find_rule_fault(rule)
            )
            for rule in rows
        ]


def _with_hits(
    messages: DataFrame, rules: Sequence[CustomRule], first_only: bool
) -> DataFrame:
    """Add ``_hits``, the (rule_id, detail) of matching valid rules in rule order, in one pass without a join."""
    valid_rules = [rule for rule in rules if not rule.fault]
    df = messages.withColumns({name: nanvl(name, lit(None)) for name in METRICS})
    df = df.withColumn("_hits", array().cast("array<array<string>>"))
    with overridden(messages.sparkSession, NON_ANSI_CONF):
        for start in range(0, len(valid_rules), _RULES_PER_STEP):
            hits = conditional_array(
                (
                    _expression(rule.condition_sql),
                    array(lit(rule.rule_id), _expression(rule.detail_sql)),
                )
                for rule in valid_rules[start : start + _RULES_PER_STEP]
            )
            short_circuit = size("_hits") > 0 if first_only else lit(False)
            accumulated_hits = when(short_circuit, col("_hits")).otherwise(
                concat("_hits", hits)
            )
            df = df.withColumn("_hits", with_pushdown_barrier(accumulated_hits))
    return df


def match_rules(messages: DataFrame, rules: Sequence[CustomRule]) -> DataFrame:
    """Return messages that match a valid rule, with the first ``rule_id`` and its detail. NaN is treated as null."""
    hits = _with_hits(messages, rules, first_only=True).filter("size(_hits) > 0")
    hit_columns = {
        "rule_id": get("_hits", 0)[0],
        "alarm_info_detail": get("_hits", 0)[1],
    }
    return hits.withColumns(hit_columns).drop("_hits")


def match_every_rule(messages: DataFrame, rules: Sequence[CustomRule]) -> DataFrame:
    """Return one row per message and matching valid rule. Unmatched probe-raised alarms have a null ``rule_id``."""
    hits = _with_hits(messages, rules, first_only=False).withColumn(
        "_hit", explode_outer("_hits")
    )
    detail = expr("if(_hit IS NULL, alarm_info_detail, _hit[1])")
    hit_columns = {"rule_id": expr("_hit[0]"), "alarm_info_detail": detail}
    return (
        hits.filter("_hit IS NOT NULL OR alarm_info_detail IS NOT NULL")
        .withColumns(hit_columns)
        .drop("_hits", "_hit")
    )


def _find_runtime_fault(messages: DataFrame, rules: Sequence[CustomRule]) -> str | None:
    try:
        with _suppress_error_logging():
            _with_hits(messages, rules, first_only=False).write.format("noop").mode(
                "append"
            ).save()
    except (PySparkException, Py4JJavaError) as error:
        condition = (
            error.getCondition() if isinstance(error, PySparkException) else None
        )
        return f"fails when it is run: {condition or type(error).__name__}"
    return None


def _find_failing_rules(
    messages: DataFrame, rules: Sequence[CustomRule]
) -> dict[str, str]:
    """Bisect the rules to find those that raise an error on any message."""
    if not rules or not (fault := _find_runtime_fault(messages, rules)):
        return {}
    if len(rules) == 1:
        return {rules[0].rule_id: fault}
    middle = len(rules) // 2
    return _find_failing_rules(messages, rules[:middle]) | _find_failing_rules(
        messages, rules[middle:]
    )


def write_skipping_faulty_rules(
    messages: DataFrame,
    rules: Sequence[CustomRule],
    write: Callable[[Sequence[CustomRule]], object],
) -> list[tuple[str, str]]:
    """Call ``write`` to store the rule matches, and return the (rule_id, fault) of each skipped rule.

    Some faults are data-dependent, so if the write fails, every rule is evaluated against all messages and the
    write is retried without the failing rules. Errors that cannot be attributed to a rule are re-raised.
    """
    try:
        with _suppress_error_logging():
            write(rules)
    except (PySparkException, Py4JJavaError):
        valid_rules = [rule for rule in rules if not rule.fault]
        if _find_runtime_fault(messages, []) or not (
            faults := _find_failing_rules(messages, valid_rules)
        ):
            raise
        rules = [
            replace(rule, fault=faults.get(rule.rule_id, rule.fault)) for rule in rules
        ]
        write(rules)
    return [(rule.rule_id, rule.fault) for rule in rules if rule.fault]
