"""Lookup joins that handle skewed join keys and lookup tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tocsin.functions.values import has_key_hash, key_hash
from tocsin.session import BROADCAST_LIMIT_SETTING, get_int_setting, shuffle_partitions

_HOT_KEY_FRACTION = 0.001
_MAX_SALTS = 512


def estimate_row_bytes() -> Column:
    """Estimate a row's in-memory size from its size when serialized as JSON."""
    return expr("octet_length(to_json(struct(*)))")


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure whether ``rows`` stay within ``spark.tocsin.broadcastLimitBytes``."""
    return (
        rows.select(F.sum(estimate_row_bytes())).collect()[0][0] or 0
    ) <= get_int_setting(rows.sparkSession, BROADCAST_LIMIT_SETTING)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``keys`` and an optional extra ``condition``.

    A lookup within the broadcast limit is broadcast, which avoids shuffling ``rows``. A larger one uses a salted
    shuffle join: each hot key is spread across many tasks, and only the hot keys' lookup rows are replicated.
    Pass ``small`` to skip the size check if the result is already known.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    if fits_broadcast(lookup) if small is None else small:
        lookup = broadcast(lookup)
    else:
        rows, lookup = _add_join_salt(rows, lookup, keys)
        join_conditions.append(col("_salt") == col("_lookup_salt"))
    joined = rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined.drop(*key_aliases.values(), "_salt", "_lookup_salt")


def _add_join_salt(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    hot_hashes = (
        rows.select(key_hash(keys).alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .collect()[0][0]
    )
    num_salts = when(
        has_key_hash(keys, hot_hashes),
        min(shuffle_partitions(rows.sparkSession), _MAX_SALTS),
    ).otherwise(1)
    return (
        rows.withColumn("_salt", spark_partition_id() % num_salts),
        lookup.withColumn("_lookup_salt", explode(sequence(lit(0), num_salts - 1))),
    )
