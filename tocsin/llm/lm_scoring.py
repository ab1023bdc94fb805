"""Document scoring with a causal self-attention model trained on the corpus itself.

Texts are encoded once into a table of subword ids. Training covers every training token in a few phases of increasing
size. In each phase, all tasks start from the same weights and train on their own partition, and Spark averages the
resulting weights (McDonald, Hall and Mann, 2010). Each phase is a regular job over materialized rows, so failed tasks
can be retried.

The model size is fixed by ``ModelShape``. Frequent subwords get dedicated symbols. Rare subwords share symbols and
split their probability by corpus frequency (Schwenk, 2007), so every text has a properly normalised probability.
"""

from __future__ import annotations

import base64
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, posexplode

from tocsin.llm.adam import Adam
from tocsin.llm.attention import (
    MAX_BATCH_SYMBOLS,
    ForwardPass,
    ModelShape,
    initial_weights,
    windows,
)
from tocsin.llm.frames import hash_fraction, sanitize_text, make_text_udf
from tocsin.llm.ragged import (
    EncodedWords,
    to_binary_array,
    bounded_batches,
    lengths_to_bounds,
    flatten,
)
from tocsin.llm.tokenization import narrowest_id_type
from tocsin.llm.word_counts import (
    END_TOKEN,
    PARTIAL_SCORES_SCHEMA,
    SMOOTHING,
    WordCounts,
    tokenize_texts,
)
from tocsin.session import materialize

# (cumulative fraction of training documents, learning rate) for each phase.
_TRAINING_PHASES = ((0.03, 0.03), (0.12, 0.03), (0.4, 0.02), (1.0, 0.01))
_WEIGHT_DECAY = 0.02
_SLICE_BYTES = 8 * 2**20
# Symbols per forward pass, small enough for the arrays to fit in the CPU cache. These do not affect the results.
_SCORING_SYMBOLS = 8192
_TRAINING_SYMBOLS = 4096
# BPE merging is quadratic in word length, so long words are encoded in chunks.
_WORD_CHUNK_PATTERN = r" ?[^ ]{1,64}| "


class SubwordTokenizer:
    """Encodes space-prefixed words as subword ids using a published byte-level BPE rank file."""

    def __init__(self, path: str) -> None:
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(subword): int(rank) for subword, rank in lines}
        self.end_id = max(self._ranks.values()) + 1
        self.id_type = narrowest_id_type(self.end_id + 1)
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_WORD_CHUNK_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        self._piece_bytes = np.zeros(self.end_id, np.int32)
        self._piece_bytes[[*self._ranks.values()]] = [*map(len, self._ranks)]

    def spell_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as subword ids."""
        data, word_bounds = flatten(pc.binary_join_element_wise("", words, " "))
        ids = self._encoding.encode_to_numpy(data.tobytes().decode()).astype(
            self.id_type
        )
        bounds = np.searchsorted(lengths_to_bounds(self._piece_bytes[ids]), word_bounds)
        # The end token was encoded as a single space, which is exactly one id and can be replaced in place.
        ids[bounds[np.flatnonzero(pc.equal(words, END_TOKEN))]] = self.end_id
        return to_binary_array(ids, bounds)

    def spell(self, tokens: EncodedWords, known: pa.Array | None = None) -> pa.Array:
        """Encode each text from :func:`tokenize_texts`. ``known`` holds cached ids, or null, per distinct word."""
        known = pa.nulls(len(tokens.distinct), pa.binary()) if known is None else known
        encoded = pc.replace_with_mask(
            known,
            known.is_null(),
            self.spell_words(tokens.distinct.filter(known.is_null())),
        )
        ids, token_bounds = flatten(encoded.take(tokens.codes), self.id_type)
        return to_binary_array(ids, token_bounds[tokens.bounds])


@dataclass(frozen=True)
class AttentionModel:
    """Model ``weights``, the subword-to-symbol mapping (``symbols``) and ln P(subword | symbol) (``log_shares``)."""

    shape: ModelShape
    weights: np.ndarray
    symbols: np.ndarray
    log_shares: np.ndarray

    @staticmethod
    def untrained(shape: ModelShape, counts: np.ndarray) -> AttentionModel:
        """Initialise as a unigram model from subword ``counts``. One eighth of the symbols are shared."""
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        num_shared = max(1, shape.symbols // 8)
        cutoff = shape.symbols - num_shared
        symbols = np.where(
            ranks < cutoff, ranks, cutoff + (ranks - cutoff) % num_shared
        ).astype(np.int32)
        symbol_counts = np.maximum(
            np.bincount(symbols, counts + SMOOTHING, shape.symbols), SMOOTHING
        )
        log_shares = np.log((counts + SMOOTHING) / symbol_counts[symbols])
        return AttentionModel(
            shape, initial_weights(shape, symbol_counts), symbols, log_shares
        )

    def log10_probabilities(self, encoded_texts: pa.Array) -> pa.Array:
        """Return each encoded text's log10 probability, using overlapping windows and scoring each token once."""
        ids, bounds = flatten(encoded_texts, narrowest_id_type(len(self.symbols)))
        log_probs = np.add.reduceat(self.log_shares[ids], bounds[:-1])
        window = self.shape.window
        stride = self.shape.stride
        for batch in windows(
            self.symbols[ids], bounds, window, stride, batch_symbols=_SCORING_SYMBOLS
        ):
            output = ForwardPass(self.shape, self.weights, batch)
            log_probs += np.bincount(
                output.texts, output.log_probabilities, len(log_probs)
            )
        return pa.array(log_probs / math.log(10))

    def descend(
        self, batches: Iterable[pa.RecordBatch], rate: float, batch_symbols: int
    ) -> Iterator[pa.RecordBatch]:
        """Train a replica on one partition of ``ids``, and yield its ``weights`` and token count (``seen``)."""
        optimiser = Adam(self.weights, rate, _WEIGHT_DECAY)
        rng = np.random.default_rng(0)
        tokens_seen = 0
        window = self.shape.window
        accumulation_steps = math.ceil(batch_symbols / _TRAINING_SYMBOLS)
        for rows in bounded_batches(batches, "ids", _SLICE_BYTES):
            ids, bounds = flatten(rows["ids"], narrowest_id_type(len(self.symbols)))
            micro_batches = windows(
                self.symbols[ids],
                bounds,
                window,
                window,
                rng,
                batch_symbols // accumulation_steps,
            )
            while step_batches := [
                *itertools.islice(micro_batches, accumulation_steps)
            ]:
                optimiser.step(
                    sum(
                        ForwardPass(self.shape, optimiser.weights, b).gradient()
                        for b in step_batches
                    )
                )
            tokens_seen += len(ids)
        if tokens_seen:
            yield pa.record_batch(
                {"weights": [optimiser.averaged], "seen": [float(tokens_seen)]}
            )

    def trained_on(
        self, encoded_df: DataFrame, rate: float, batch_symbols: int
    ) -> AttentionModel:
        """Train one replica per partition of ``encoded_df`` (ids) and average them, weighted by token count."""
        train_partition = partial(self.descend, rate=rate, batch_symbols=batch_symbols)
        replicas_df = encoded_df.select("ids").mapInArrow(
            train_partition, "weights array<float>, seen double"
        )
        by_param = replicas_df.select(
            "seen", posexplode("weights").alias("place", "weight")
        ).groupBy("place")
        mean = (
            by_param.agg(expr("sum(weight * seen) / sum(seen) AS weight"))
            .toArrow()
            .sort_by("place")["weight"]
        )
        return (
            replace(self, weights=mean.to_numpy().astype(np.float32))
            if len(mean)
            else self
        )


def _subword_counts(encoded_df: DataFrame, vocabulary_size: int) -> np.ndarray:
    def count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary_size, np.int64)
        for rows in bounded_batches(batches, "ids", _SLICE_BYTES):
            counts += np.bincount(
                flatten(rows["ids"], narrowest_id_type(vocabulary_size))[0],
                minlength=len(counts),
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        encoded_df.select("ids")
        .mapInArrow(count_ids, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        *[column.to_numpy() for column in totals.columns], vocabulary_size
    )


def _choose_batch_size(num_tokens: float) -> int:
    """Return a capped power of two near sqrt(``num_tokens``), so batch size and step count grow at the same rate."""
    return min(2 ** math.isqrt(int(num_tokens)).bit_length(), MAX_BATCH_SYMBOLS)


def train_attention(
    encoded_df: DataFrame, vocabulary_size: int, shape: ModelShape, epochs: int = 1
) -> AttentionModel:
    """Train for ``epochs`` full passes over ``encoded_df`` (ids). Empty input gives a uniform subword distribution."""
    counts = _subword_counts(encoded_df, vocabulary_size)
    model = AttentionModel.untrained(shape, counts)
    row_hash = hash_fraction("ids")
    for _ in range(epochs):
        for (start, _), (end, rate) in itertools.pairwise([(0, 0), *_TRAINING_PHASES]):
            model = model.trained_on(
                encoded_df.filter((row_hash >= start) & (row_hash < end)),
                rate,
                _choose_batch_size(counts.sum()),
            )
    return model


def score_documents(
    docs_df: DataFrame,
    is_train: Column,
    tokenizer: SubwordTokenizer,
    shape: ModelShape = ModelShape(),
    epochs: int = 1,
    frequent_words: int = 2**19,
) -> DataFrame:
    """Train on the rows of ``docs_df`` (doc_id, text) where ``is_train`` is true, then score all rows.

    ``score`` is the attention model's log10 probability of a text, including its end token. ``base_score`` is the
    equivalent for a smoothed word-level unigram baseline, returned with ``n_tokens``, ``n_known`` and ``train_tokens``.
    The baseline omits the cost of encoding an out-of-vocabulary word's characters, so compare each score across
    documents rather than against the other.

    Null or empty texts consist of only the end token, and long texts are not truncated. Every row is counted and
    scored, including duplicates and rows with a null id. A null ``is_train`` is treated as false. Subword frequency
    ties are broken by id. Empty input returns no rows, and extra columns are ignored.
    """
    texts_df = docs_df.select(
        "doc_id",
        sanitize_text("text").alias("text"),
        is_train.eqNullSafe(True).alias("training"),
    )
    word_counts = WordCounts.of(texts_df, frequent_words)
    frequent_vocab = word_counts.frequent
    cached_ids = word_counts.frequent.mapped(tokenizer.spell_words)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_batches(batches, "text", _SLICE_BYTES):
            tokens = tokenize_texts(rows["text"])
            passthrough = {name: rows[name] for name in ("doc_id", "training")}
            word_indices = frequent_vocab.numbers_of(tokens)
            ids = tokenizer.spell(tokens, cached_ids.take(word_indices))
            yield pa.record_batch(
                {
                    **passthrough,
                    "ids": ids,
                    **frequent_vocab.partial_scores(tokens, word_indices),
                }
            )

    schema = f"doc_id {texts_df.schema['doc_id'].dataType.simpleString()}, training boolean, ids binary, {PARTIAL_SCORES_SCHEMA}"
    encoded_df = materialize(
        texts_df.mapInArrow(encode, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    model = train_attention(
        encoded_df.filter("training"), tokenizer.end_id + 1, shape, epochs
    )
    score = make_text_udf(model.log10_probabilities, "double", _SLICE_BYTES // 8)("ids")
    scored_df = encoded_df.select("row", "doc_id", "training", score.alias("score"))
    return scored_df.join(word_counts.finish(encoded_df, "row"), "row").drop("row")
