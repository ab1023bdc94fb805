"""Tokenize full texts with a pretrained tokenizer, caching token ids per word."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tocsin.llm.ragged import EncodedWords, to_binary_array, lengths_to_bounds, flatten

ID_TYPE = np.dtype("<u4")
"""The dtype of the token ids stored in this package's binary ``ids`` columns."""

_MAX_CACHE_BYTES = 32 * 2**20
_WORDS_PER_CALL = 500
_PROBE_TEXT = "It's one  word,\nthen 12 3 more.\n\n É é\u00a0 (x) 'll\t end. "


def tokenizer_path(file_name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def narrowest_id_type(vocabulary_size: int) -> np.dtype:
    """Return little-endian uint16 if it can hold every token id, otherwise uint32."""
    return np.dtype("<u2") if vocabulary_size <= 2**16 else ID_TYPE


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space or line feed that follows a visible ASCII character or one from U+00C0 to U+07FF."""
    mask = np.zeros(len(data) + 1, bool)
    after_ascii = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F)
    after_letter = (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    mask[2:-1] = ((data[2:] == 0x20) | (data[2:] == 0x0A)) & (
        after_ascii | after_letter
    )
    return mask


class Encoder:
    """Wraps a ``tokenizers`` file and an end-of-text id. Serialized with each task, so executors don't need the file.

    Most tokenizers never merge across word boundaries. For those, each task encodes a word once and stores its ids in
    a size-limited cache. A probe text checks whether that is safe; otherwise texts are encoded whole.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.end_id = end_id
        self.vocabulary_size = max(self._tokenizer.get_vocab_size(), end_id + 1)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self._by_word = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word = self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == [
            *expected_ids,
            end_id,
        ]

    def _spell(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(word_list)
        )
        return to_binary_array(
            np.array(encoding.ids, ID_TYPE), lengths_to_bounds(lengths)
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``words``, encoding only cache misses."""
        num_cached = len(self._known_words)
        merged = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        misses = merged.dictionary[num_cached:]
        new_ids = [
            self._spell(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        if merged.dictionary.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = merged.dictionary, ids
        return ids.take(merged.indices[num_cached:])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, with ``end_id`` after each text. Nulls are treated as empty."""
        data, bounds = flatten(texts)
        is_boundary = (
            _word_boundary_mask(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        words = EncodedWords.between(
            data, split_offsets, np.searchsorted(split_offsets, bounds)
        )
        ids, word_bounds = flatten(
            self._recall(words.distinct).take(words.codes), ID_TYPE
        )
        text_bounds = word_bounds[words.bounds]
        return np.insert(ids, text_bounds[1:], self.end_id), text_bounds + np.arange(
            len(text_bounds)
        )
