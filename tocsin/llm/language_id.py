"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases that occur in a language's training sample, using a suffix
automaton with one transition per byte. A phrase costs the number of bits needed to encode its position in the sample,
which keeps costs comparable across sample sizes. The language with the shortest encoding is predicted.

Texts are parsed in full, vectorised across blocks of ``BLOCK_BYTES``. Phrases do not cross block boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    length,
    lit,
    rlike,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tocsin.llm.frames import hash_fraction, sanitize_text, make_text_udf
from tocsin.llm.ragged import enumerate_rows, flatten, translate
from tocsin.session import create_small_table

UNDETERMINED = "und"
BLOCK_BYTES = 512
_MAX_LANGUAGES = 256
_PASSAGE_CHARS = 256
_OVERSAMPLING = 2
_SLICE_BYTES = 8 * 2**20
_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_PREDICTION_SCHEMA = "struct<lang: string, score: double, phrase_bytes: double>"


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad each text, collapsing runs of ASCII non-letters into a single space."""
    data, bounds = flatten(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    data = translate(data, _NORMALISATION_TABLE)
    is_extra_space = data == _SPACE
    is_extra_space[1:] &= data[:-1] == _SPACE
    is_extra_space[bounds[:-1]] = False
    return data[~is_extra_space], bounds - np.searchsorted(
        np.flatnonzero(is_extra_space), bounds
    )


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the suffix automaton's (source, byte, target) edges. Paths from state 0 are the sample's substrings."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_len, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_len.append(max_len[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][byte]
        if max_len[target] > max_len[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            max_len.append(max_len[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return np.array(
        [
            (source, *edge)
            for source, edges in enumerate(transitions)
            for edge in edges.items()
        ],
        np.int32,
    )


@dataclass(frozen=True)
class LanguageProfile:
    """A language's name, training sample size and suffix automaton."""

    name: str
    sample_bytes: int
    edges: np.ndarray

    def _parser(self) -> tuple[bytes, np.ndarray]:
        """Return a byte-to-symbol mapping and a transition table indexed by state and symbol.

        Entries are the next state's offset in the flattened table. A missing edge starts a new phrase by moving to
        an extra start state with the same index as the symbol. Symbol 0 represents any byte absent from the sample.
        """
        source, byte, target = self.edges.T
        alphabet = np.sort(byte[source == 0])
        width = len(alphabet) + 1
        symbols = np.zeros(256, np.uint8)
        symbols[alphabet] = np.arange(1, width)
        table = np.tile(
            np.arange(width, dtype=np.int32) * width, (width + target.max() + 1, 1)
        )
        table[width + source, symbols[byte]] = (width + target) * width
        table[1:width] = table[table[width, 1:] // width]
        return symbols.tobytes(), table

    def count_phrases(self, blocks: np.ndarray, num_active: np.ndarray) -> np.ndarray:
        """Count phrases in each column of ``blocks``. Only the first ``num_active[i]`` columns extend to row ``i``."""
        symbols, table = self._parser()
        transitions = table.ravel()
        start_state_limit = table.shape[1] ** 2
        states = np.zeros(blocks.shape[1], np.int32)
        phrase_counts = np.zeros(blocks.shape[1], np.int16)
        for row, count in zip(
            translate(blocks, symbols), num_active[num_active > 0], strict=False
        ):
            states = transitions.take(states[:count] + row[:count])
            phrase_counts[:count] += states < start_state_limit
        return phrase_counts


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one profile per language, sorted by name."""

    languages: tuple[LanguageProfile, ...]

    def phrase_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase counts per language and text, and each text's normalised length in bytes."""
        data, bounds = normalise(texts)
        text_idx, block_idx = enumerate_rows(-(-np.diff(bounds) // BLOCK_BYTES))
        starts = bounds[text_idx] + block_idx * BLOCK_BYTES
        lengths = np.minimum(bounds[text_idx + 1] - starts, BLOCK_BYTES)
        order = np.argsort(-lengths, kind="stable")
        blocks = sliding_window_view(np.pad(data, (0, BLOCK_BYTES)), BLOCK_BYTES)[
            starts[order]
        ].T.copy()
        num_active = np.searchsorted(-lengths[order], -np.arange(BLOCK_BYTES))
        counts = [
            np.bincount(text_idx[order], profile.count_phrases(blocks, num_active))
            for profile in self.languages
        ]
        return np.array(counts), np.diff(bounds)

    def _identify(self, texts: pa.Array) -> pa.Array:
        phrase_counts, lengths = self.phrase_counts(texts)
        # Each phrase is encoded as a position in the sample or as one of 256 literal bytes.
        bits = phrase_counts * np.log2(
            [[profile.sample_bytes + 256] for profile in self.languages]
        )
        best = bits.argmin(axis=0)
        names = pa.array([profile.name for profile in self.languages]).take(best)
        score = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        phrase_bytes = lengths / phrase_counts[best, np.arange(len(best))]
        return pa.StructArray.from_arrays(
            [names, score, phrase_bytes], ["lang", "score", "phrase_bytes"]
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang``, its ``score`` and the mean phrase length, ``phrase_bytes``.

        The score is the predicted language's probability, normalised over all languages. Ties are broken by language
        name. Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(0.0)).cast(
            _PREDICTION_SCHEMA
        )
        if not self.languages:
            return undetermined
        prediction = make_text_udf(self._identify, _PREDICTION_SCHEMA, _SLICE_BYTES)(
            sanitize_text(text)
        )
        return when(rlike(text, lit(_LETTER_PATTERN)), prediction).otherwise(
            undetermined
        )


def _sample_passages(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample passages uniformly within each language, oversampling to fill ``sample_bytes``."""
    valid_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    valid_df = valid_df.select(
        "doc_id", col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    valid_df = valid_df.withColumns(
        {"chars": length("text"), "seed": xxhash64("doc_id", "text")}
    )
    stats = (
        valid_df.groupBy("lang")
        .agg(F.sum("chars"), F.min("seed"))
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(stats) > _MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {_MAX_LANGUAGES} languages")
    stats_df = create_small_table(
        labelled_df.sparkSession,
        stats,
        "lang string, total_chars bigint, least_seed bigint",
    )
    starts = explode(sequence(lit(1), col("chars"), lit(_PASSAGE_CHARS)))
    passages_df = valid_df.join(broadcast(stats_df), "lang").withColumn("start", starts)
    is_sampled = (
        hash_fraction("seed", "start") * col("total_chars")
        < _OVERSAMPLING * sample_bytes
    )
    # Always include one passage per language so that no sample is empty.
    passages_df = passages_df.filter(
        is_sampled | expr("seed = least_seed AND start = 1")
    )
    return passages_df.select(
        "lang", substring("text", "start", _PASSAGE_CHARS).alias("passage")
    ).distinct()


def train_language_model(
    labelled_df: DataFrame, sample_bytes: int = 2**16
) -> LanguageModel:
    """Build one automaton per language in ``labelled_df`` (doc_id, text, lang), using up to ``sample_bytes`` each.

    Document ids are only used to seed sampling. Rows with a null language or no letters are skipped, passages are
    deduplicated, and extra columns are ignored. Empty input produces a model with no languages.
    """

    def build_profile(passages: pa.Table) -> pa.Table:
        shuffled = passages.sort_by([("order", "ascending"), ("passage", "ascending")])[
            "passage"
        ].combine_chunks()
        sample = normalise(shuffled)[0].tobytes()[:sample_bytes]
        edges = build_suffix_automaton(sample).tobytes()
        return pa.table(
            {
                "lang": passages["lang"][:1],
                "sample_bytes": [len(sample)],
                "edges": [edges],
            }
        )

    sample_df = _sample_passages(labelled_df, sample_bytes).withColumn(
        "order", xxhash64("passage")
    )
    rows = (
        sample_df.groupBy("lang")
        .applyInArrow(build_profile, "lang string, sample_bytes bigint, edges binary")
        .collect()
    )
    profiles = [
        LanguageProfile(name, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for name, size, edges in rows
    ]
    return LanguageModel(tuple(sorted(profiles, key=lambda profile: profile.name)))


def keep_known_languages(
    docs_df: DataFrame, model: LanguageModel, min_phrase_bytes: float = 1.5
) -> DataFrame:
    """Filter to documents in a language the model recognises, preserving all columns.

    Drops texts that are null, have no letters, or have a mean phrase length below ``min_phrase_bytes`` in the
    predicted language (typical of unknown scripts). If the model has no languages, all texts containing a letter are
    kept. Rows are evaluated independently, including duplicates.
    """
    if not model.languages:
        return docs_df.filter(col("text").rlike(_LETTER_PATTERN))
    prediction = model.identify("text")
    return docs_df.filter(
        (prediction["lang"] != UNDETERMINED)
        & (prediction["phrase_bytes"] >= min_phrase_bytes)
    )
