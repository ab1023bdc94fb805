"""Array helpers for the work inside a task.

Rows of unequal length lie end to end in one flat array. Their *bounds* have one more entry than there are rows, and
row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ROW_OVERHEAD_BYTES = 64


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row of each flat position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def enumerate_rows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row of each flat position, and its place within that row."""
    bounds = lengths_to_bounds(lengths)
    rows = row_indices(bounds)
    return rows, np.arange(bounds[-1]) - bounds[rows]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flatten(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """View strings or binary values as a flat array of ``dtype`` and its bounds. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the rows of a flat array as binary values, the inverse of :func:`flatten`."""
    offsets = pa.array(bounds * flat.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Replace each byte by its entry in ``table``."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8).reshape(data.shape)


def bounded_slices(columns: Iterable[pa.Array], limit: int) -> Iterator[slice]:
    """Cover the rows with slices of at most ``limit`` bytes. A larger row gets a slice of its own, whole."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in columns
    )
    bounds = lengths_to_bounds(sizes + _ROW_OVERHEAD_BYTES)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` so that each holds at most ``limit`` bytes of ``column``, or a single row."""
    for batch in batches:
        for rows in bounded_slices([batch[column]], limit):
            yield batch[rows]


@dataclass(frozen=True)
class EncodedWords:
    """The words of several texts, as ``codes`` into their ``distinct`` spellings, with the ``bounds`` of each text."""

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.Array

    @staticmethod
    def between(data: np.ndarray, cuts: np.ndarray, bounds: np.ndarray) -> EncodedWords:
        """Take the UTF-8 bytes between successive ``cuts`` as words."""
        encoded = to_binary_array(data, cuts).dictionary_encode()
        return EncodedWords(
            encoded.indices.to_numpy(), bounds, encoded.dictionary.view(pa.string())
        )

    @staticmethod
    def of(texts: pa.Array, kinds: bytes) -> EncodedWords:
        """Take each run of bytes of one kind as a word. ``kinds`` gives every byte's kind, and 0 only separates."""
        data, bounds = flatten(texts)
        kind = translate(data, kinds)
        changes = np.ones(len(data) + 1, bool)
        changes[1:-1] = kind[1:] != kind[:-1]
        changes[bounds] = True
        runs = np.flatnonzero(changes)
        is_word = kind[runs[:-1]] != 0
        cuts = lengths_to_bounds(np.diff(runs)[is_word])
        return EncodedWords.between(
            data[kind != 0], cuts, np.searchsorted(runs[:-1][is_word], bounds)
        )
