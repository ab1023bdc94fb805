"""Tests for SimHash fingerprints and groups against per-bit and all-pairs reference implementations."""

import random
from contextlib import nullcontext

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    disable_broadcast,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    override_arrow_batch_size,
)
from tests.support import limit_rows_per_task, to_sorted_tuples
from tocsin.llm import queries
from tocsin.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
    simhash,
)
from tocsin.session import create_small_table


def reference_simhash(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(2**bit)) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance=3):
    ids = np.array([*fingerprints])
    hashes = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    group_ids = {}
    for root in np.argsort(ids):
        stack = [root]
        while stack:
            if ids[node := stack.pop()] not in group_ids:
                group_ids[ids[node]] = ids[root]
                stack += np.flatnonzero(
                    np.bitwise_count(hashes ^ hashes[node]) <= max_distance
                ).tolist()
    return group_ids


def test_sample_data_matches_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    group_ids = brute_force_groups(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert to_sorted_tuples(queries.simhash_groups(spark, sample_dir)) == expected


@pytest.mark.parametrize("width", [1, 3])
def test_simhash_handles_edge_case_texts_and_tied_bits(spark, width):
    corpus_df = documents(
        spark, [*edge_case_rows(), (1, "four words tie often")]
    ).coalesce(1)
    for text, actual in corpus_df.select("text", simhash("text", width)).collect():
        assert actual % 2**64 == reference_simhash(text, width)


@pytest.mark.parametrize(
    ("distance", "max_cell_rows", "broadcast"),
    [(3, 150, False), (3, 12, True), (1, 9999, True)],
)
def test_groups_clusters_and_chains_regardless_of_cell_splitting(
    spark, distance, max_cell_rows, broadcast
):
    rng = random.Random(0)

    def flip_random_bits(value, num_bits):
        return value ^ sum(2**bit for bit in rng.sample(range(64), num_bits))

    cluster_centre, values = rng.getrandbits(64), [0, 2**63, 2**64 - 1]
    for _ in range(300):
        values.append(flip_random_bits(values[-1], rng.choice([1, 3, 3, 3, 4, 30])))
    values += [
        flip_random_bits(cluster_centre, rng.randrange(8)) for _ in range(600)
    ] + [cluster_centre] * 400
    fingerprints = dict(
        zip(
            rng.sample(range(5000), len(values)),
            (value - 2**63 for value in values),
            strict=True,
        )
    )
    fingerprints_df = create_small_table(
        spark, [*fingerprints.items()], "doc_id bigint, fingerprint bigint"
    )
    with (
        override_arrow_batch_size(spark, 500),
        limit_rows_per_task(spark, 1500),
        nullcontext() if broadcast else disable_broadcast(spark),
    ):
        actual = to_sorted_tuples(
            group_fingerprints(fingerprints_df, distance, max_cell_rows).drop(
                "fingerprint"
            )
        )
    assert actual == sorted(brute_force_groups(fingerprints, distance).items())


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (3, text.upper()),
        (9, f"{text} more"),
        (None, text),
        (1, None),
        (2, " "),
        *[(7, "twice")] * 2,
    ]
    corpus_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns and to_sorted_tuples(
        deduplicated_df.select("doc_id")
    ) == [(1,), (3,), (7,)]


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
