"""Document fingerprints based on closed syncmers (Edgar, 2021).

A k-mer of a text's UTF-8 bytes is an *anchor* if its first or last s-mer has the minimum hash of all its s-mers. This
depends only on the k-mer, so a passage has the same anchors regardless of its position or context. Anchors are at most
``K - S`` bytes apart, and every shared passage of ``2K - S`` bytes contains a shared anchor.

A fingerprint is a Base64-encoded sequence of six-byte records. The first is a digest of the full text. Each remaining
record is an anchor: a one-byte offset from the previous anchor and a five-byte hash. Two fingerprints are therefore
enough to measure similarity and locate shared spans without the original texts.

All operations are row-wise and need no shuffle. Duplicate rows produce identical results, empty input returns no rows,
and other columns are unaffected.
"""

from __future__ import annotations

import base64
import itertools
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tocsin.llm.frames import make_text_udf
from tocsin.llm.ragged import to_binary_array, flatten, row_indices, splitmix64

K, S = 39, 8
SMER_MULTIPLIER = 0x9E3779B97F4A7C15
_RECORD_BYTES, _RECORD_CHARS = 6, 8
_HASH_BITS = 40
_SLICE_BYTES = 2**18
_COMPARISON_FIELDS = ["fingerprint", "likeness"]
_SPAN_FIELDS = ["left_start", "right_start", "length"]


def _smers(data: np.ndarray) -> np.ndarray:
    """Return each eight-byte sliding window as a little-endian uint64."""
    return np.ndarray(
        max(len(data) - S + 1, 0), "<u8", np.ascontiguousarray(data), strides=(1,)
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def closed_syncmers(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of the closed syncmers. A first or last s-mer that ties for the minimum qualifies."""
    hashes = (_smers(data) * np.uint64(SMER_MULTIPLIER) >> np.uint64(32)).astype(
        np.uint32
    )
    min_hashes = _sliding_minimum(hashes, K - S + 1)
    return np.flatnonzero(
        (hashes[: len(min_hashes)] == min_hashes) | (hashes[K - S :] == min_hashes)
    )


def _encode_fingerprints(texts: pa.Array) -> pa.Array:
    data, bounds = flatten(texts)
    starts = closed_syncmers(data)
    rows = row_indices(np.searchsorted(starts, bounds))
    in_bounds = starts + K <= bounds[rows + 1]
    starts, rows = starts[in_bounds], rows[in_bounds]
    smers = _smers(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, K - S, S), K - S):
        hashes = splitmix64(hashes ^ smers[starts + offset])
    deltas = starts - np.maximum(np.concatenate([[0], starts[:-1]]), bounds[rows])
    digests = [
        xxhash.xxh3_64_intdigest(data[start:stop])
        for start, stop in itertools.pairwise(bounds.tolist())
    ]
    anchor_bounds = np.searchsorted(starts, bounds)
    records = np.insert(
        hashes << np.uint64(8) | deltas.astype(np.uint64),
        anchor_bounds[:-1],
        np.array(digests, np.uint64),
    )
    packed = np.ndarray(
        len(records), f"V{_RECORD_BYTES}", records.astype("<u8"), strides=(8,)
    ).tobytes()
    encoded = np.frombuffer(base64.b64encode(packed), np.uint8)
    return to_binary_array(
        encoded, (anchor_bounds + np.arange(len(anchor_bounds))) * _RECORD_CHARS
    ).view(pa.string())


@dataclass(frozen=True)
class Anchors:
    """Decoded fingerprints: a digest per row, and the row, hash and byte position of each anchor."""

    digests: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    positions: np.ndarray

    @staticmethod
    def of(fingerprints: pa.Array) -> Anchors:
        """Decode fingerprints, treating null as the fingerprint of an empty string."""
        encoded, bounds = flatten(
            fingerprints.fill_null(_encode_fingerprints(pa.array([""]))[0].as_py())
        )
        bounds = bounds // _RECORD_CHARS
        packed = base64.b64decode(encoded.tobytes()) + bytes(8 - _RECORD_BYTES)
        records = np.ndarray(bounds[-1], "<i8", packed, strides=(_RECORD_BYTES,)) & (
            256**_RECORD_BYTES - 1
        )
        anchors = np.delete(records, bounds[:-1])
        anchor_bounds = bounds - np.arange(len(bounds))
        rows = row_indices(anchor_bounds)
        offsets = np.concatenate([[0], np.cumsum(anchors & 0xFF)])
        return Anchors(
            records[bounds[:-1]],
            rows,
            anchors >> 8,
            offsets[1:] - offsets[anchor_bounds[rows]],
        )

    def by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted composite (row, hash) keys and the corresponding anchor indices."""
        keys = self.rows << _HASH_BITS | self.hashes
        order = np.argsort(keys, kind="stable")
        return keys[order], order

    def match(self, other: Anchors) -> tuple[np.ndarray, np.ndarray]:
        """Pair the n-th occurrence of each hash in a row with its n-th occurrence in the same row of ``other``."""
        (keys, order), (other_keys, other_order) = self.by_hash(), other.by_hash()
        indices = np.arange(len(keys))
        occurrence = indices - np.maximum.accumulate(
            np.where(np.diff(keys, prepend=-1) != 0, indices, 0)
        )
        other_indices = np.minimum(
            np.searchsorted(other_keys, keys) + occurrence, len(other_keys)
        )
        is_match = np.append(other_keys, -1)[other_indices] == keys
        return order[is_match], other_order[other_indices[is_match]]


def _compute_similarity(left_prints: pa.Array, right_prints: pa.Array) -> pa.Array:
    left = Anchors.of(left_prints)
    right = Anchors.of(right_prints)
    match_counts = np.bincount(
        left.rows[left.match(right)[0]], minlength=len(left_prints)
    )
    anchor_counts = np.bincount(
        np.concatenate([left.rows, right.rows]), minlength=len(left_prints)
    )
    return pa.array(
        (match_counts + (left.digests == right.digests)) / (anchor_counts / 2 + 1)
    )


def _compare_texts(text: pa.Array, *others: pa.Array, names: list[str]) -> pa.Array:
    base_fps = _encode_fingerprints(text)
    other_fps = [_encode_fingerprints(other) for other in others]
    comparisons = [
        pa.StructArray.from_arrays(
            [fps, _compute_similarity(base_fps, fps)], _COMPARISON_FIELDS
        )
        for fps in other_fps
    ]
    return pa.StructArray.from_arrays([base_fps, *comparisons], ["fingerprint", *names])


def _shared_spans(left_prints: pa.Array, right_prints: pa.Array) -> pa.Array:
    left = Anchors.of(left_prints)
    right = Anchors.of(right_prints)
    left_indices, right_indices = left.match(right)
    order = np.argsort(left_indices)
    rows = left.rows[left_indices[order]]
    starts = left.positions[left_indices[order]]
    shifts = right.positions[right_indices[order]] - starts
    is_span_start = np.ones(len(rows), bool)
    is_span_start[1:] = (
        (np.diff(rows) != 0) | (np.diff(shifts) != 0) | (np.diff(starts) > K)
    )
    first = np.flatnonzero(is_span_start)
    last = np.flatnonzero(np.roll(is_span_start, -1))
    fields = [
        starts[first],
        starts[first] + shifts[first],
        starts[last] + K - starts[first],
    ]
    bounds = np.searchsorted(rows[first], np.arange(len(left_prints) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
    )


def fingerprint(text: Column | str) -> Column:
    """Fingerprint a text without truncation. Null is treated as empty; texts under ``K`` bytes get only a digest."""
    return make_text_udf(_encode_fingerprints, "string", _SLICE_BYTES)(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Compute the fraction of matching records in two fingerprints (Dice similarity). Only equal texts score 1."""
    return make_text_udf(_compute_similarity, "double", _SLICE_BYTES)(left, right)


def compare_texts(text: Column | str, **others: Column | str) -> Column:
    """Return a struct with the ``fingerprint`` of ``text`` and a comparison field for each name in ``others``.

    Each comparison holds the other text's fingerprint and its ``likeness`` to ``text``. This takes one Python UDF
    pass, whereas calling :func:`likeness` on two :func:`fingerprint` columns takes two.
    """
    fields = "".join(
        f", {name}: struct<fingerprint: string, likeness: double>" for name in others
    )
    compare_udf = make_text_udf(
        partial(_compare_texts, names=[*others]),
        f"struct<fingerprint: string{fields}>",
        _SLICE_BYTES,
    )
    return compare_udf(text, *others.values())


def shared_spans(left: Column | str, right: Column | str) -> Column:
    """Return the spans shared by two fingerprints, as (left_start, right_start, length) in UTF-8 bytes.

    A span is a run of overlapping anchors that all have the same offset between the two texts.
    """
    fields = ", ".join(f"{name}: bigint" for name in _SPAN_FIELDS)
    return make_text_udf(_shared_spans, f"array<struct<{fields}>>", _SLICE_BYTES)(
        left, right
    )
