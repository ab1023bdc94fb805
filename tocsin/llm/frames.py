"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
import math
import string
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    translate,
    when,
    xxhash64,
)

from tocsin.llm.ragged import bounded_slices
from tocsin.operators.lookups import fits_broadcast

_SAMPLES_PER_RANGE = 32


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. All-ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python UDFs: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that processes about ``slice_bytes`` at a time, without splitting values."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = bounded_slices(columns, slice_bytes)
        return pa.concat_arrays(
            [func(*[column[row_slice] for column in columns]) for row_slice in slices]
        )

    return arrow_udf(apply_in_slices, return_type)


def hash_fraction(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic value in [0, 1), uniformly distributed across distinct inputs."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def estimate_text_partitions(documents: DataFrame, bytes_per_partition: int) -> int:
    """Return the number of partitions of size ``bytes_per_partition`` needed to hold the ``text`` column."""
    total_bytes = documents.select(F.sum(octet_length("text") + 1)).first()[0] or 0
    return max(1, math.ceil(total_bytes / bytes_per_partition))


def compute_range_boundaries(df: DataFrame, key: str, num_ranges: int) -> list:
    """Return ascending boundaries that split the distinct values of ``key`` into about ``num_ranges`` equal ranges."""
    n_samples = num_ranges * _SAMPLES_PER_RANGE
    keys = (
        df.select(key)
        .dropna()
        .filter(hash_fraction(key) * df.count() < n_samples)
        .distinct()
        .limit(2 * n_samples)
    )
    sample = sorted({row[0] for row in keys.collect()})
    step = max(1, math.ceil(len(sample) / num_ranges))
    return sample[step::step]


def range_partition_id(key: Column, bounds: Sequence[int] | Sequence[str]) -> Column:
    """Return the range partition id of ``key``: the number of ``bounds`` at or below it, found by binary search."""
    if not bounds:
        return lit(0)
    lookup = from_json(
        lit(json.dumps(bounds)),
        "array<string>" if isinstance(bounds[0], str) else "array<bigint>",
    )
    steps = lit([2**power for power in reversed(range(len(bounds).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: acc
        + when(get(lookup, acc + step - 1) <= key, step).otherwise(0),
    )


def filter_by_doc_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) documents whose ``doc_id`` is in ``ids``, using a null-safe join.

    The ids are broadcast when small enough, which avoids shuffling the documents.
    """
    lookup_ids = ids.select(col("doc_id").alias("listed_id"))
    join_condition = documents["doc_id"].eqNullSafe(lookup_ids["listed_id"])
    return documents.join(
        broadcast(lookup_ids) if fits_broadcast(lookup_ids) else lookup_ids,
        join_condition,
        how,
    )
