"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002) and pivot distance tables.

The tables hold each fingerprint's Hamming distances to a fixed set of pivots. By the triangle inequality, two
fingerprints within ``d`` bits differ by at most ``d`` in their distance to every pivot. Pairs that exceed this bound
are pruned, and the remaining candidates are verified by exact Hamming distance.

Pivot filtering alone would leave a fixed fraction of all pairs to compare, so the tables are built per *bucket* (or
cell). Two fingerprints within ``d`` bits agree on at least one of any ``d + 1`` disjoint sets of bits, and a bucket
holds those that agree on one such set. A bucket too large for a task is split recursively on its remaining bits. No
pair is missed, regardless of corpus or cluster size, and identical fingerprints are deduplicated before the search.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tocsin.llm.frames import filter_by_doc_ids, make_text_udf
from tocsin.llm.ragged import (
    NOT_WHITE_SPACE,
    enumerate_rows,
    flatten,
    splitmix64,
    translate,
)
from tocsin.operators.incidents import connected_components
from tocsin.operators.lookups import join_lookup
from tocsin.session import materialize, create_small_table

PIVOTS = splitmix64(np.arange(1, 17, dtype=np.uint64))
_HASH_SEED = 42
_SLICE_BYTES = 2**19
_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if NOT_WHITE_SPACE[byte] else _SPACE for byte in range(256)
).lower()
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and XXH64 hash of every shingle."""
    data, bounds = flatten(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )
    data = translate(data, _NORMALISATION_TABLE)
    is_extra_space = data == _SPACE
    is_extra_space[1:] &= data[:-1] == _SPACE
    # Leave exactly one space after each word, so every shingle is a contiguous slice.
    data = data[~is_extra_space]
    bounds = bounds - np.searchsorted(np.flatnonzero(is_extra_space), bounds)
    word_starts = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
    text_bounds = np.searchsorted(word_starts, bounds)
    word_counts = np.diff(text_bounds)
    rows, offsets = enumerate_rows(
        np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    )
    first_words = text_bounds[rows] + offsets
    stops = (
        word_starts[np.minimum(first_words + shingle_words, text_bounds[rows + 1])] - 1
    )
    shingles = map(
        data.tobytes().__getitem__,
        map(slice, word_starts[first_words].tolist(), stops.tolist()),
    )
    return rows, np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)),
        "<u8",
        len(rows),
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    rows, hashes = _shingle_hashes(texts, shingle_words)
    bin_offsets = 256 * rows
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(rows, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in over half of its shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``shingle_words`` words forms
    a single shingle. A null text or one without words hashes to 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
        _SLICE_BYTES,
    )(text)


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's groups with union-find, and return every node's root (the smallest index in its group)."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def pivot_search(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Find near-duplicate fingerprints within each bucket, and return edges (src, dst) that span their groups."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    distances = np.bitwise_count(PIVOTS[:, None] ^ bits).astype(np.int8)
    # Sort by bucket and first pivot distance, so each row scans forward only until a neighbour is out of range.
    keys = bucket_ids.astype(np.int64) * 256 + distances[0]
    order = np.argsort(keys)
    keys = np.append(keys[order], 2**62)
    distances = distances[:, order]
    bits = bits[order]
    node_ids = node_ids[order]
    roots = np.arange(len(nodes))
    rows = np.arange(len(bits))
    for offset in itertools.count(1):
        rows = rows[keys[rows + offset] - keys[rows] <= max_distance]
        if not len(rows):
            break
        candidates = rows[
            np.abs(distances[:, rows] - distances[:, rows + offset]).max(axis=0)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        roots = _union_groups(roots, node_ids[matches], node_ids[matches + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"src": nodes[has_parent], "dst": nodes[roots[has_parent]]})


def _search_sorted_buckets(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Search each batch's buckets together, buffering the last one because it may continue in the next batch."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered,
                [
                    batch[name].to_numpy()
                    for name in ("split", "shared_bits", "fingerprint")
                ],
            ]
        )
        bucket_ids = np.concatenate(
            [[0], np.cumsum((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))]
        )
        is_complete = bucket_ids < bucket_ids[-1]
        yield pivot_search(bucket_ids[is_complete], rows[2, is_complete], max_distance)
        buffered = rows[:, ~is_complete]
    yield pivot_search(np.zeros(buffered.shape[1]), buffered[2].copy(), max_distance)


def _refine_mask(mask: int, n_splits: int) -> list[int]:
    """Split the unset bits of a signed 64-bit ``mask`` round-robin into ``n_splits`` sets, and OR each with it."""
    unset_bits = [
        -(2**63) if bit == 63 else 2**bit for bit in range(64) if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[i::n_splits]) for i in range(n_splits)]


def _bucket_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Assign distinct fingerprints to size-limited buckets (split, shared_bits) so every matching pair shares one."""
    bucket_cols = ["split", "shared_bits"]
    masks, pending_splits, bucketed_dfs = [0], [0], []
    rows = fingerprints.select("fingerprint", lit(0).alias("parent"))
    while pending_splits:
        splits = []
        for parent in pending_splits:
            for mask in _refine_mask(masks[parent], max_distance + 1):
                splits.append((parent, len(masks), mask))
                masks.append(mask)
        split_lookup = create_small_table(
            rows.sparkSession, splits, "parent bigint, split bigint, mask bigint"
        )
        rows = join_lookup(rows, split_lookup, ["parent"], "inner")
        rows = rows.select(
            "fingerprint", "split", expr("fingerprint & mask AS shared_bits")
        )
        oversized = materialize(
            rows.groupBy(bucket_cols).count().filter(col("count") > max_cell_rows)
        )
        pending_splits = sorted(
            row.split for row in oversized.select("split").distinct().collect()
        )
        if not pending_splits:
            bucketed_dfs.append(rows)
            break
        with_counts = materialize(join_lookup(rows, oversized, bucket_cols))
        bucketed_dfs.append(with_counts.filter("count IS NULL").drop("count"))
        rows = with_counts.filter("count IS NOT NULL").select(
            "fingerprint", col("split").alias("parent")
        )
    return (
        reduce(DataFrame.unionByName, bucketed_dfs)
        .repartition(*bucket_cols)
        .sortWithinPartitions(bucket_cols)
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_cell_rows: int = 256
) -> DataFrame:
    """Label ``fingerprints`` (doc_id, fingerprint) with the minimum doc_id in their connected component.

    Two fingerprints are connected if they differ by at most ``max_distance`` bits. ``max_cell_rows`` is the size above
    which buckets are split further. It affects the query plan but never the result.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("the distance must be from 0 to 15 bits")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    distinct = materialize(distinct)
    # A bucket with more than 2**d distinct fingerprints has over d unmasked bits, so splitting always makes progress.
    buckets = _bucket_fingerprints(
        distinct, max_distance, max(max_cell_rows, 2**max_distance)
    )
    edges = buckets.mapInArrow(
        partial(_search_sorted_buckets, max_distance=max_distance),
        "src bigint, dst bigint",
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = distinct.join(components, "fingerprint", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    min_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("least_id"))
    )
    labels = materialize(
        join_lookup(members, min_ids, ["component"]).select("fingerprint", "least_id")
    )
    labelled = join_lookup(
        fingerprints.select("doc_id", "fingerprint"), labels, ["fingerprint"]
    )
    return labelled.select(
        "doc_id", "fingerprint", coalesce("least_id", "doc_id").alias("component_id")
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's doc_id, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Null texts and texts without words have fingerprint 0 and are matched like any other. Long texts are not truncated,
    and tied bits resolve to 0. Every input row produces an output row, including duplicates. A row with a null id is
    grouped normally, but ``component_id`` is null only if the group has no other id. Empty input returns no rows, and
    columns other than doc_id and text are ignored.
    """
    fingerprints = materialize(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows with the same id (including null) are kept or dropped together, and are deduplicated on (doc_id, text).
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    id_stats = groups.groupBy("doc_id").agg(
        expr("bool_or(doc_id <=> component_id) AS stays"), expr("count(*) AS rows")
    )
    duplicate_ids = materialize(id_stats.filter("NOT stays OR rows > 1"))
    unique_docs = filter_by_doc_ids(documents, duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("stays")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_doc_ids(documents, repeated_ids, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
