"""Tests for closed syncmer selection and fingerprint-based text comparison."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows, generate_text
from tocsin.llm import syncmers
from tocsin.llm.syncmers import (
    SMER_MULTIPLIER,
    Anchors,
    K,
    S,
    fingerprint,
    likeness,
    shared_spans,
)
from tocsin.session import create_small_table


def reference_syncmers(text):
    data = (text or "").encode()
    smers = [
        int.from_bytes(data[start : start + S], "little")
        for start in range(len(data) - S + 1)
    ]
    ranks = [smer * SMER_MULTIPLIER % 2**64 >> 32 for smer in smers]
    windows = (
        (start, ranks[start : start + K - S + 1]) for start in range(len(data) - K + 1)
    )
    return [
        (start, data[start : start + K])
        for start, window in windows
        if min(window) in (window[0], window[-1])
    ]


def compare_pairs(spark, pairs):
    pairs_df = create_small_table(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    return fingerprints_df.select(
        likeness("a", "b").alias("likeness"), shared_spans("a", "b").alias("spans")
    ).collect()


def test_anchors_match_reference_closed_syncmers(spark):
    table = (
        documents(spark, edge_case_rows())
        .coalesce(1)
        .select("text", fingerprint("text").alias("print"))
        .toArrow()
    )
    anchors = Anchors.of(table["print"].combine_chunks())
    texts = table["text"].to_pylist()
    expected = [
        (row_index, *anchor)
        for row_index, text in enumerate(texts)
        for anchor in reference_syncmers(text)
    ]
    assert [*zip(anchors.rows, anchors.positions)] == [
        (row_index, start) for row_index, start, _ in expected
    ]
    kmers = [kmer for *_, kmer in expected]
    assert (
        len(set(kmers))
        == len(set(anchors.hashes))
        == len(set(zip(kmers, anchors.hashes)))
    )


def test_similarity_reflects_overlap_ratio(spark):
    text = generate_text(1, 2000)
    other = generate_text(2, 2000)
    pairs = [
        (text, text[: len(text) // 2] + other[: len(text) // 2]),
        (text, other),
        ("ab", "ba"),
        (text, text + "!"),
    ]
    half_overlap, unrelated, short, near_duplicate, *identical = compare_pairs(
        spark, pairs + [(None, "")] + [(case, case) for case in EDGE_CASE_TEXTS]
    )
    assert (
        half_overlap.likeness == pytest.approx(0.5, abs=0.05)
        and 0.99 < near_duplicate.likeness < 1
    )
    assert unrelated == short == (0, []) and {row.likeness for row in identical} == {1}


def test_shared_spans_locates_moved_passage_from_fingerprints(spark):
    passage = generate_text(1, 60, "south")
    left, right = (
        f"{generate_text(2, 300)}|{passage}|{generate_text(3, 9)}",
        f"{generate_text(4, 20)}#{passage}#{generate_text(5, 500)}",
    )
    ((left_start, right_start, length),) = compare_pairs(
        spark, [("x", "y"), (left, right)]
    )[1].spans
    span_bytes = left.encode()[left_start : left_start + length]
    assert (
        span_bytes == right.encode()[right_start : right_start + length]
        and span_bytes in passage.encode()
    )
    assert length >= len(passage.encode()) - 2 * (K - S)


def test_single_pass_comparison_matches_separate_calls(spark):
    pairs_df = create_small_table(
        spark,
        [(generate_text(1, 300), generate_text(1, 100)), (None, "")],
        "a string, b string",
    )
    comparison = syncmers.compare_texts("a", other="b")
    expected_df = pairs_df.select(
        fingerprint("a"), fingerprint("b"), likeness(fingerprint("a"), fingerprint("b"))
    )
    assert (
        pairs_df.select(
            comparison.fingerprint,
            comparison.other.fingerprint,
            comparison.other.likeness,
        ).collect()
        == expected_df.collect()
    )


def test_null_fingerprints_and_empty_input(spark):
    assert (
        create_small_table(spark, [(None,)], "a string")
        .select(likeness("a", "a"))
        .first()[0]
        == 1
    )
    assert documents(spark, []).select(fingerprint("text")).collect() == []
