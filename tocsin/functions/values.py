"""Column helpers for numbers, ids, timestamps and small arrays, independent of session time zone and ANSI mode."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    explode,
    expr,
    least,
    lit,
    nanvl,
    reverse,
    try_add,
    unix_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
MAX_LONG = 2**63 - 1


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def finite_mean(value: Column) -> Column:
    """Compute the mean of finite numbers, scaling them down first if their sum overflows."""
    scale = float(2**64)
    return when(is_finite(avg(value)), avg(value)).otherwise(avg(value / scale) * scale)


def exceeds(value: Column, bound: Column | float) -> Column:
    """Check whether ``value`` exceeds ``bound``, treating NaN as null because Spark sorts it above all numbers."""
    return nanvl(value, lit(None)) > bound


def numeric_id(text: Column) -> Column:
    """Parse an id as a bigint. Return null unless it is an optional sign followed by digits and fits in 64 bits."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding toward negative infinity."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def saturating_add(left: Column, right: Column) -> Column:
    """Return ``left + right``, capped at ``MAX_LONG``. ``right`` must be non-negative."""
    return coalesce(try_add(left, right), lit(MAX_LONG))


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return floor_div(unix_millis(timestamp), HOUR_MS)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor_div(unix_millis(timestamp), DAY_MS).cast("int"))


def _key_hash_sql(keys: Iterable[str]) -> str:
    return "xxhash64(0" + "".join(f", `{key}`" for key in keys) + ")"


def key_hash(keys: Iterable[str]) -> Column:
    """Return a 64-bit hash of zero or more key columns."""
    return expr(_key_hash_sql(keys))


def has_key_hash(keys: Iterable[str], hashes: Iterable[int]) -> Column:
    """Check whether a row's ``key_hash`` is in ``hashes``. Uses a SQL string, which is fast to build for long lists."""
    hash_literals = ", ".join(f"{value}L" for value in hashes)
    return expr(
        f"{_key_hash_sql(keys)} IN ({hash_literals})" if hash_literals else "false"
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator, since predicate pushdown inlines a plain alias into every filter that uses it."""
    return explode(array(value))


def conditional_array(choices: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array from (condition, value) pairs, keeping the values whose condition is true.

    Unlike ``filter`` and ``array_compact``, which Spark interprets, this supports code generation.
    """
    return concat(
        *[
            when(condition, array(value)).otherwise(array())
            for condition, value in choices
        ]
    )


def first_items(items: Column | str, count: Column | int) -> Column:
    """Return the first ``count`` elements of an array, or the whole array if it is shorter."""
    return F.slice(items, 1, least(lit(count), lit(2**31 - 1)).cast("int"))


def last_items(items: Column | str, count: Column | int) -> Column:
    """Return the last ``count`` elements of an array, or the whole array if it is shorter."""
    return reverse(first_items(reverse(items), count))
