"""Tests for sequence packing: token ID round trips and placement against a brute-force reference."""

import json
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    override_arrow_batch_size,
)
from tests.support import to_sorted_tuples
from tocsin.llm import queries
from tocsin.llm.packing import (
    SequenceBudget,
    assemble_sequences,
    pack_balanced,
    pack_documents,
)
from tocsin.llm.tokenization import ID_TYPE, Encoder, tokenizer_path


def assert_encoder_matches_tokenizer(path):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(path)
    fragments = [
        *"aZé'.1 \n\t\r  ",
        "'s",
        "\u00a0",
        "\u2028",
        "\u0301",
        "任",
        "😀",
        "Σ",
        "\x1c",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)),
    ]
    encoder = Encoder(path, end_id=7)
    for batch in (texts[:1000], texts[1000:], []):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        actual = [row.tolist() for row in np.split(ids, offsets[1:])[:-1]]
        assert actual == [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            for text in batch
        ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    assert_encoder_matches_tokenizer(tokenizer_path(name))


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(
        Path(tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert_encoder_matches_tokenizer(str(tmp_path / "prefixed.json"))


def brute_force_pack(lengths, budget):
    num_sequences = -(-sum(lengths) // budget.capacity)
    token_counts = [0] * num_sequences
    costs = [0.0] * num_sequences
    pieces = []
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    while pending:
        pending.sort()
        neg_length, doc_index, start = pending.pop(0)
        candidates = [
            i
            for i in range(num_sequences)
            if token_counts[i] - neg_length <= budget.capacity
        ]
        target = min(
            candidates
            or (
                i for i in range(num_sequences) if token_counts[i] == min(token_counts)
            ),
            key=costs.__getitem__,
        )
        piece_length = min(-neg_length, budget.capacity - token_counts[target])
        pieces.append((doc_index, start, piece_length, target, token_counts[target]))
        token_counts[target], costs[target] = token_counts[
            target
        ] + piece_length, costs[target] + budget.cost(piece_length)
        pending += [(neg_length + piece_length, doc_index, start + piece_length)] * (
            piece_length < -neg_length
        )
    return sorted(pieces)


@pytest.mark.parametrize("seed", range(10))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(seed):
    rng = random.Random(seed)
    budget = SequenceBudget(capacity=64, attention_parity=16)
    lengths = [
        rng.choice([1, 8, 8, 64, 128, rng.randint(1, 40), rng.randint(1, 200)])
        for _ in range(15 * seed)
    ]
    assert pack_balanced(lengths, budget) == brute_force_pack(lengths, budget)


def assert_contiguous(pieces, capacity):
    token_counts = defaultdict(int)
    for sequence_id, offset, length in to_sorted_tuples(
        pieces.select(["sequence_id", "offset", "length"])
    ):
        assert offset == token_counts[sequence_id] and length > 0
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity
    return token_counts


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = edge_case_rows() + [
        (100 + seed, generate_text(seed, seed)) for seed in range(40)
    ]
    budget = SequenceBudget(capacity=96)
    with override_arrow_batch_size(spark, 9):
        packed = pack_documents(
            documents(spark, rows), queries.packing_encoder(), budget, task_bytes=70_000
        ).toArrow()
    token_counts = assert_contiguous(packed, budget.capacity)
    assembled = assemble_sequences(spark.createDataFrame(packed), 9, budget).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist() for row in assembled
    }
    for sequence_id, num_tokens in token_counts.items():
        assert sequences[sequence_id][num_tokens:] == [9] * (
            budget.capacity - num_tokens
        ) * (num_tokens.bit_count() > 1)
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    actual = [
        (
            str(piece["doc_id"]),
            piece["start"] + i,
            sequences[piece["sequence_id"]][piece["offset"] + i],
        )
        for piece in packed.to_pylist()
        for i in range(piece["length"])
    ]
    expected = [
        (str(doc_id), *token)
        for doc_id, text in rows
        for token in enumerate([*tokenizer.encode(text or "").ids, 1])
    ]
    assert sorted(actual) == sorted(expected)


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    rows = [(seed, generate_text(seed, 10 * seed)) for seed in range(60)]
    first, second = (
        to_sorted_tuples(
            pack_documents(corpus_df, queries.packing_encoder(), task_bytes=50_000)
        )
        for corpus_df in (
            documents(spark, rows),
            documents(spark, reversed(rows)).repartition(3),
        )
    )
    assert first == second


def test_sample_data_needs_minimal_padding(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).toArrow()
    token_counts = assert_contiguous(pieces, 2048)
    assert sum(token_counts.values()) > 2048 * (len(token_counts) - 1)
    assert len(pieces["doc_id"].unique()) == len(
        read_sample_rows(sample_dir, "documents", "doc_id")
    )


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), queries.packing_encoder()).isEmpty()
