"""A smoothed word-level unigram model of a corpus, used as the baseline for language-model scores.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a fixed number of the most frequent words are
sent to every task. The rest are looked up with a join, and are too rare to cause skew.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, size

from tocsin.llm.ragged import EncodedWords, bounded_batches
from tocsin.session import materialize

END_TOKEN = ""
"""The end-of-text token. Words are never empty, so it cannot collide with one."""

SMOOTHING = 0.1
PARTIAL_SCORES_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, rare_words array<string>"
)
_SLICE_BYTES = 8 * 2**20
_MAX_KEY_BYTES = 65


def tokenize_texts(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters, split on ASCII whitespace and append ``END_TOKEN`` to each text."""
    # With trailing whitespace and no leading whitespace, the split yields exactly one empty token, at the end.
    padded = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts).cast(pa.string()), "", " ")
    )
    token_lists = pc.ascii_split_whitespace(padded)
    tokens = token_lists.flatten().dictionary_encode()
    return EncodedWords(
        tokens.indices.to_numpy(),
        token_lists.offsets.to_numpy().astype(np.int64),
        tokens.dictionary,
    )


def _keys(words: pa.Array) -> pa.Array:
    """Return bounded-size join keys. A long word becomes its SHA-256, prefixed with a space, which no word contains."""
    is_long = pc.greater(pc.binary_length(words), _MAX_KEY_BYTES)
    digests = [
        f" {hashlib.sha256(word.encode()).hexdigest()}"
        for word in words.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(words, is_long, pa.array(digests)) if digests else words


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, "text", _SLICE_BYTES):
        tokens = tokenize_texts(batch["text"])
        train_mask = np.repeat(
            batch["training"].to_numpy(zero_copy_only=False), np.diff(tokens.bounds)
        )
        counts = np.bincount(tokens.codes[train_mask], minlength=len(tokens.distinct))
        yield pa.record_batch(
            {
                "word": _keys(tokens.distinct),
                "count": counts,
                "uses": np.bincount(tokens.codes),
            }
        )


@dataclass(frozen=True)
class FrequentWords:
    """The most frequent words and their training counts, sent to every task."""

    words: pa.Array
    counts: np.ndarray

    def numbers_of(self, tokens: EncodedWords) -> pa.Array:
        """Return the index in ``words`` of each distinct token, or null for a rare token."""
        # Build the hash table on the tokens: they are the smaller side, and building costs more than probing.
        token_indices = (
            pc.index_in(self.words, _keys(tokens.distinct)).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(token_indices >= 0)
        word_indices = np.full(len(tokens.distinct), -1)
        word_indices[token_indices[matched]] = matched
        return pa.array(word_indices, mask=word_indices < 0)

    def mapped(self, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Apply ``func`` to the words. Long words are stored only as hashes, so they map to null."""
        return pc.if_else(pc.starts_with(self.words, " "), None, func(self.words))

    def partial_scores(
        self, tokens: EncodedWords, word_indices: pa.Array
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return the ``PARTIAL_SCORES_SCHEMA`` columns: sums over each text's frequent tokens, and its rare words."""
        keys = _keys(tokens.distinct)
        indices = word_indices.fill_null(-1).to_numpy()
        is_known = np.append(self.counts > 0, False)
        log_counts = np.append(np.log10(self.counts + SMOOTHING), 0)
        rare_positions = np.flatnonzero((indices < 0)[tokens.codes])
        rare_bounds = np.searchsorted(rare_positions, tokens.bounds).astype(np.int32)
        return {
            "n_tokens": np.diff(tokens.bounds),
            "n_known": np.add.reduceat(
                is_known[indices][tokens.codes], tokens.bounds[:-1], dtype=np.int64
            ),
            "log_counts": np.add.reduceat(
                log_counts[indices][tokens.codes], tokens.bounds[:-1]
            ),
            "rare_words": pa.ListArray.from_arrays(
                rare_bounds, keys.take(tokens.codes[rare_positions])
            ),
        }


@dataclass(frozen=True)
class WordCounts:
    """The ``table`` of training counts for all words, plus the ``total`` and ``distinct`` training token counts."""

    table: DataFrame
    frequent: FrequentWords
    total: int
    distinct: int

    @staticmethod
    def of(texts: DataFrame, max_frequent_words: int) -> WordCounts:
        """Count the tokens of ``texts`` (text, training)."""
        counts = texts.select("text", "training").mapInArrow(
            _count_words, "word string, count bigint, uses bigint"
        )
        table = materialize(
            counts.groupBy("word").agg(
                F.sum("count").alias("count"), F.sum("uses").alias("uses")
            )
        )
        total, distinct = table.selectExpr(
            "coalesce(sum(count), 0)", "count_if(count > 0)"
        ).first()
        # Derive the frequency cutoff from a histogram. It has fewer than sqrt(2 * tokens) rows, so is safe to collect.
        histogram = np.array(
            sorted(table.groupBy("uses").count().collect(), reverse=True), np.int64
        ).reshape(-1, 2)
        cutoff = histogram[np.cumsum(histogram[:, 1]) > max_frequent_words, 0].max(
            initial=0
        )
        top_words = (
            table.filter(col("uses") > int(cutoff)).select("word", "count").toArrow()
        )
        frequent = FrequentWords(
            top_words["word"].combine_chunks().cast(pa.string()),
            top_words["count"].to_numpy(),
        )
        return WordCounts(table, frequent, total, distinct)

    def finish(self, partial_scores: DataFrame, key: str) -> DataFrame:
        """Compute n_tokens, n_known, train_tokens and base_score per unique ``key`` from stored partial scores."""
        rare_tokens = partial_scores.select(key, explode("rare_words").alias("word"))
        known_by_key = rare_tokens.join(
            self.table.filter("count > 0").hint("shuffle_hash"), "word"
        ).groupBy(key)
        log_count_sum = F.sum(log10(col("count") + SMOOTHING))
        rare_scores = known_by_key.agg(
            count("*").alias("rare_known"), log_count_sum.alias("rare_logs")
        )
        scores = partial_scores.select(
            key, "n_tokens", "n_known", "log_counts", size("rare_words").alias("rare")
        )
        scores = scores.join(rare_scores, key, "left").fillna(
            0, ["rare_known", "rare_logs"]
        )
        oov_log_counts = (col("rare") - col("rare_known")) * math.log10(SMOOTHING)
        log_normalizer = col("n_tokens") * math.log10(
            self.total + SMOOTHING * (self.distinct + 1)
        )
        return scores.select(
            key,
            "n_tokens",
            (col("n_known") + col("rare_known")).alias("n_known"),
            lit(self.total).cast("bigint").alias("train_tokens"),
            (
                col("log_counts") + col("rare_logs") + oov_log_counts - log_normalizer
            ).alias("base_score"),
        )
