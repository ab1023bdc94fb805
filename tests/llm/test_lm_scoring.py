"""Test attention against a per-token reference and finite differences, and the baseline against unigram counts."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, to_sorted_tuples
from tocsin.llm import lm_scoring, queries
from tocsin.llm.adam import Adam
from tocsin.llm.attention import ForwardPass, ModelShape, windows
from tocsin.llm.lm_scoring import (
    AttentionModel,
    SubwordTokenizer,
    score_documents,
    train_attention,
)
from tocsin.llm.ragged import lengths_to_bounds
from tocsin.llm.tokenization import tokenizer_path
from tocsin.llm.word_counts import WordCounts, tokenize_texts

SHAPE = ModelShape(width=5, window=6, stride=4, branches=3)
END_ID = 11


@pytest.fixture(scope="module")
def speller():
    return SubwordTokenizer(tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(
    scope="module", params=[1, 40], ids=["soft attention", "sharp attention"]
)
def model(request):
    untrained = AttentionModel.untrained(SHAPE, np.arange(END_ID + 1.0))
    weights = np.random.default_rng(0).normal(0, 0.6, len(untrained.weights))
    SHAPE.parts(weights)["query"] *= request.param
    return replace(untrained, weights=weights)


def encode_token_ids(sequences):
    return pa.array([np.array(ids, "<u2").tobytes() for ids in sequences])


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def next_subword_probabilities(model, context):
    weights = SHAPE.parts(model.weights)
    vectors = weights["embedding"][model.symbols[context]]
    attention = softmax(
        vectors @ (vectors[-1] @ weights["query"])
        + weights["distance_bias"][: len(context)][::-1]
    )
    hidden = np.append((vectors[-1] + attention @ vectors @ weights["value"])[:-1], 1)
    member_probs = np.array([softmax(hidden @ matrix) for matrix in weights["members"]])
    return (softmax(hidden @ weights["groups"])[:, None] * member_probs).ravel()[
        model.symbols
    ] * np.exp(model.log_shares)


def test_overlapping_windows_score_each_token_once_with_causal_context(model):
    sequences = [
        [*np.random.default_rng(length).integers(END_ID, size=length), END_ID]
        for length in [*range(12), 300]
    ]
    expected = []
    for ids in sequences:
        overflow = np.maximum(np.arange(len(ids)) + 1 - SHAPE.window, 0)
        window_starts = -(-overflow // SHAPE.stride) * SHAPE.stride
        distributions = [
            next_subword_probabilities(model, [END_ID, *ids][start : pos + 1])
            for pos, start in enumerate(window_starts)
        ]
        assert np.allclose(np.sum(distributions, axis=1), 1)
        expected.append(
            sum(
                math.log10(probs[token_id])
                for probs, token_id in zip(distributions, ids, strict=True)
            )
        )
    assert np.allclose(model.log10_probabilities(encode_token_ids(sequences)), expected)


def test_gradient_matches_finite_differences(model):
    symbols = np.random.default_rng(1).integers(9, size=40)
    (batch,) = windows(
        symbols, lengths_to_bounds([3, 20, 17]), SHAPE.window, SHAPE.stride
    )

    def loss(step):
        return -ForwardPass(SHAPE, model.weights + step, batch).log_probabilities.sum()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(model.weights))
    ]
    assert np.allclose(
        ForwardPass(SHAPE, model.weights, batch).gradient(),
        numerical_gradient,
        atol=1e-5,
    )


def test_gradient_matches_finite_differences_for_even_width():
    shape = replace(SHAPE, width=4)
    rng = np.random.default_rng(2)
    weights = rng.normal(
        0, 0.6, len(AttentionModel.untrained(shape, np.ones(END_ID)).weights)
    )
    (batch,) = windows(
        rng.integers(9, size=40),
        lengths_to_bounds([3, 20, 17]),
        shape.window,
        shape.stride,
    )

    def loss(step):
        return -ForwardPass(shape, weights + step, batch).log_probabilities.sum()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(weights))
    ]
    assert np.allclose(
        ForwardPass(shape, weights.astype(np.float32), batch).gradient(),
        numerical_gradient,
        atol=1e-4,
    )


@pytest.mark.parametrize("shift", [-300, -90, 85, 300])
def test_extreme_logits_are_numerically_stable_in_float32(model, shift):
    (batch,) = windows(
        np.random.default_rng(1).integers(9, size=40),
        lengths_to_bounds([3, 37]),
        SHAPE.window,
        SHAPE.stride,
    )
    shifted = model.weights.astype(np.float32)
    params = SHAPE.parts(shifted)
    for biases in (
        params["distance_bias"],
        params["groups"][-1],
        params["members"][:, -1],
    ):
        biases += shift
    actual, expected = (
        ForwardPass(SHAPE, weights, batch) for weights in (shifted, model.weights)
    )
    assert np.allclose(actual.log_probabilities, expected.log_probabilities, atol=1e-3)
    assert np.allclose(actual.gradient(), expected.gradient(), rtol=1e-3, atol=1e-2)


def test_gradient_accumulation_matches_single_pass_weights(model, monkeypatch):
    batch = pa.record_batch(
        {
            "ids": encode_token_ids(
                [[*np.random.default_rng(0).integers(END_ID, size=500), END_ID]]
            )
        }
    )
    (single_pass,) = model.descend([batch], rate=0.01, batch_symbols=96)
    monkeypatch.setattr(lm_scoring, "_TRAINING_SYMBOLS", 24)
    (accumulated,) = model.descend([batch], rate=0.01, batch_symbols=96)
    assert np.allclose(
        single_pass["weights"][0].as_py(), accumulated["weights"][0].as_py()
    )


def test_weight_decay_bounds_weights_under_constant_gradient():
    optimiser = Adam(np.zeros(2), rate=0.1, decay=0.2)
    for _ in range(2000):
        optimiser.step(np.array([-100.0, 100.0]))
    assert np.allclose([optimiser.weights, optimiser.averaged], [5, -5], atol=0.01)


def test_distributed_training_learns_pattern_requiring_attention(spark):
    # Each token repeats the one two positions earlier, so the previous token alone is a poor predictor.
    sequences = [
        [*np.tile(np.random.default_rng(seed).integers(6, size=2), 100), 6]
        for seed in range(4100)
    ]
    train_df = spark.createDataFrame(
        pa.table({"ids": encode_token_ids(sequences[100:])})
    ).repartition(2)
    trained = train_attention(train_df, 7, ModelShape(branches=3), epochs=2)
    log_prob_per_token = (
        trained.log10_probabilities(encode_token_ids(sequences[:100])).to_numpy().mean()
        / 201
    )
    assert log_prob_per_token > 0.25 * math.log10(1 / 6)


def test_batch_encoding_matches_individual_encoding(speller):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    individual_encodings = [
        speller.spell(tokenize_texts(pa.array([text])))[0].as_py() for text in texts
    ]
    assert (
        speller.spell(tokenize_texts(pa.array(texts))).to_pylist()
        == individual_encodings
    )
    assert np.frombuffer(individual_encodings[0], speller.id_type).tolist() == [
        speller.end_id
    ]


@pytest.mark.parametrize("frequent_words", [0, 5, 10**6])
def test_cached_encodings_match_uncached(spark, speller, frequent_words):
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        f"{'long' * 30} " * 9,
        generate_text(1, 50),
    ]
    train_df = documents(spark, enumerate(texts)).select(
        "text", lit(True).alias("training")
    )
    frequent = WordCounts.of(train_df, frequent_words).frequent
    tokens = tokenize_texts(pa.array(texts))
    cached_encodings = frequent.mapped(speller.spell_words).take(
        frequent.numbers_of(tokens)
    )
    assert speller.spell(tokens, cached_encodings) == speller.spell(tokens)


def compute_baseline_scores(rows, is_training):
    tokens = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), doc_tokens in zip(rows, tokens, strict=True)
        if is_training(doc_id)
        for token in doc_tokens
    )
    total = counts.total()
    denominator = total + 0.1 * (len(counts) + 1)
    scores = [
        sum(math.log10((counts[token] + 0.1) / denominator) for token in doc_tokens)
        for doc_tokens in tokens
    ]
    in_vocab_counts = [
        sum(token in counts for token in doc_tokens) for doc_tokens in tokens
    ]
    columns = [
        [doc_id for doc_id, _ in rows],
        [*map(len, tokens)],
        in_vocab_counts,
        [total] * len(rows),
        scores,
    ]
    return to_sorted_tuples(pa.table(columns, list("abcde")))


def assert_matches_baseline(scores_df, rows, is_training):
    table = scores_df.toArrow()
    actual = table.select(
        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    )
    assert_same_rows(
        to_sorted_tuples(actual), compute_baseline_scores(rows, is_training)
    )
    assert all(-math.inf < score < 0 for score in table["score"].to_pylist())
    return table


def test_baseline_and_held_out_scores_on_sample_data(spark, sample_dir, speller):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    table = assert_matches_baseline(
        queries.language_model_scores(spark, sample_dir), rows, is_training
    )
    train_sequences, held_out_sequences = (
        speller.spell(
            tokenize_texts(
                pa.array(
                    [
                        text
                        for doc_id, text in rows
                        if is_training(doc_id) == is_train_split
                    ]
                )
            )
        )
        for is_train_split in (True, False)
    )
    counts = np.bincount(
        np.frombuffer(b"".join(train_sequences.to_pylist()), speller.id_type),
        minlength=speller.end_id + 1,
    )
    subword_unigram_score = (
        AttentionModel.untrained(ModelShape(), counts)
        .log10_probabilities(held_out_sequences)
        .to_numpy()
        .sum()
    )
    score, base_score = (
        table.filter(table["held_out"])[name].to_numpy().sum()
        for name in ("score", "base_score")
    )
    # The baseline does not score the subwords of out-of-vocabulary words, which favours it on such a small corpus.
    assert score > 0.85 * subword_unigram_score and score > 1.04 * base_score


def test_edge_case_rows_match_baseline_with_join_lookup(spark, speller):
    rows = edge_case_rows() + [
        (100 + seed, generate_text(seed, 50)) for seed in range(20)
    ]
    scores_df = score_documents(
        documents(spark, rows), col("doc_id") > 0, speller, frequent_words=5
    )
    assert_matches_baseline(scores_df, rows, lambda doc_id: (doc_id or 0) > 0)


def test_handles_empty_training_set_and_empty_input(spark, speller):
    rows = [(1, "unseen words"), (2, None)]
    assert_matches_baseline(
        score_documents(documents(spark, rows), lit(False), speller),
        rows,
        lambda _: False,
    )
    assert score_documents(documents(spark, []), lit(True), speller).isEmpty()
