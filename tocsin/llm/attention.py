"""A small causal self-attention language model in NumPy: the arithmetic that one task does on its own texts.

It has one residual attention layer with a learned bias per distance. With a single head, the key projection folds
into that of the queries, and the output projection into that of the values. A softmax over a whole subword
vocabulary would cost a thousand times the rest, so the output has two levels (Goodman, 2001): a group of symbols,
then a symbol of that group.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tocsin.llm.ragged import enumerate_rows

MAX_BATCH_SYMBOLS = 16384
# Rows of odds whose sum lies in this range lose nothing in single precision.
_SAFE_EXP_SUM_RANGE = (1e-10, 1e30)
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class ModelShape:
    """The model's ``width``, its attention ``window`` and ``stride``, and the ``branches`` of each output level."""

    width: int = 16
    window: int = 16
    stride: int = 12
    branches: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window or self.width < 2 or self.branches < 2:
            raise ValueError(
                "need 0 < stride <= window, and a width and branches of at least 2"
            )

    @property
    def symbols(self) -> int:
        return self.branches**2

    def layout(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.symbols, self.width),
            "query": (self.width, self.width),
            "value": (self.width, self.width),
            "distance_bias": (self.window,),
            "groups": (self.width, self.branches),
            "members": (self.branches, self.width, self.branches),
        }

    def parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """View a flat vector of weights or gradients as its named arrays."""
        shapes = self.layout()
        spans = itertools.pairwise(
            itertools.accumulate(map(math.prod, shapes.values()), initial=0)
        )
        return {
            name: flat[slice(*span)].reshape(shapes[name])
            for name, span in zip(shapes, spans, strict=True)
        }


@dataclass(frozen=True)
class Batch:
    """Windows of ``inputs``, the flat positions in them that are ``scored``, and the symbol and text of each."""

    inputs: np.ndarray
    scored: np.ndarray
    targets: np.ndarray
    texts: np.ndarray


def windows(
    symbols: np.ndarray,
    bounds: np.ndarray,
    window: int,
    stride: int,
    shuffler: np.random.Generator | None = None,
    batch_symbols: int = MAX_BATCH_SYMBOLS,
) -> Iterator[Batch]:
    """Cover texts with windows that start every ``stride`` symbols, and score each symbol in the first that has it.

    The rest of a later window is context. Texts all close with the same end symbol, which so also precedes each text.
    """
    lengths = np.diff(bounds)
    overlap = window - stride
    text, number = enumerate_rows(np.maximum(1, -(-(lengths - overlap) // stride)))
    starts = bounds[text] + number * stride
    places = np.arange(window)
    # Which places a window scores depends only on how many it fills, and on whether it is its text's first.
    filled = places < np.arange(window + 1)[:, None]
    is_scored = np.concatenate([filled, filled & (places >= overlap)])
    kind = np.minimum(bounds[text + 1] - starts, window) + len(filled) * (number > 0)
    frames = sliding_window_view(
        np.pad(symbols, (1, window), constant_values=symbols[-1]), window + 1
    )
    order = shuffler.permutation(len(starts)) if shuffler else np.arange(len(starts))
    per_batch = max(1, batch_symbols // window)
    for own in np.split(order, range(per_batch, len(order), per_batch)):
        frame = frames[starts[own]]
        scored = np.flatnonzero(is_scored.take(kind[own], axis=0))
        targets = frame[:, 1:].take(scored)
        texts = text[own].repeat(window).take(scored)
        yield Batch(frame[:, :-1].astype(np.intp), scored, targets, texts)


def _rows(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _as_blocks(values: np.ndarray) -> np.ndarray:
    """View rows as equal blocks. Narrow matrices multiply about twice as fast in blocks that fit the cache."""
    return values.reshape(
        -1, math.gcd(len(_rows(values)), _BLOCK_ROWS), values.shape[-1]
    )


def _project(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_as_blocks(values) @ np.ascontiguousarray(matrix)).reshape(
        *values.shape[:-1], -1
    )


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of corresponding rows."""
    return (_as_blocks(left).swapaxes(1, 2) @ _as_blocks(right)).sum(axis=0)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis and keep it. For short rows a product is several times faster than ``sum``."""
    return (_rows(values) @ np.ones(values.shape[-1], values.dtype)).reshape(
        *values.shape[:-1], 1
    )


def _exponentiate_in_place(
    logits: np.ndarray, logits_of: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Turn rows of logits into odds, in place, and return the sum of each row.

    Subtracting a row's maximum is slow and changes no probability. It is done only for the few rows whose odds
    overflow or vanish, which ``logits_of`` computes again from their numbers.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        totals = _row_sums(np.exp(logits, out=logits))
    unsafe = np.flatnonzero(totals != totals.clip(*_SAFE_EXP_SUM_RANGE))
    if len(unsafe):
        again = logits_of(unsafe)
        logits[unsafe] = np.exp(again - again.max(axis=1, keepdims=True))
        totals[unsafe] = _row_sums(logits[unsafe])
    return totals


def _scatter_add_rows(table: np.ndarray, numbers: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``table`` with its number. Seen as complex, two features go in one step."""
    if table.shape[1] % 2 == 0:
        table, rows = (
            values.view(np.promote_types(values.dtype, np.complex64))
            for values in (table, rows)
        )
    cells = np.arange(table.size).reshape(table.shape).take(numbers, axis=0)
    np.add.at(table.ravel(), cells.ravel(), rows.ravel())


class _HierarchicalSoftmax:
    """The two output levels. Rows are sorted by group, so that a block of one group takes one product for both."""

    def __init__(
        self, weights: dict[str, np.ndarray], hidden: np.ndarray, batch: Batch
    ) -> None:
        members = weights["members"]
        branches = len(weights["members"])
        self._matrices = np.concatenate(
            [np.tile(weights["groups"], (branches, 1, 1)), members], axis=2
        )
        self.order = np.argsort(
            (batch.targets // branches).astype(np.min_scalar_type(branches)),
            kind="stable",
        )
        targets = batch.targets[self.order]
        self._rows = batch.scored[self.order]
        group = self._group = targets // branches
        self._hidden = hidden.take(self._rows, axis=0)
        # The last feature is constant, and its weights are the biases.
        self._hidden[:, -1] = 1
        starts = sorted(
            {
                *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(),
                *range(0, len(group), _BLOCK_ROWS),
            }
        )
        self._spans = [
            *zip(
                map(slice, starts, [*starts[1:], None]),
                group[starts].tolist(),
                strict=True,
            )
        ]
        self._odds = np.empty((len(targets), 2 * branches), hidden.dtype)
        for span, own in self._spans:
            self._hidden[span].dot(self._matrices[own], self._odds[span])
        self._choices = self._odds.reshape(-1, branches)
        self._totals = _exponentiate_in_place(self._choices, self._logits)
        self._picks = np.arange(0, self._odds.size, branches)
        self._picks[0::2] += group
        self._picks[1::2] += targets - group * branches
        self._picked = self._odds.take(self._picks) / self._totals[:, 0]
        logs = np.log(np.maximum(self._picked, np.finfo(hidden.dtype).tiny))
        self.log_probabilities = logs[0::2] + logs[1::2]

    def _logits(self, choices: np.ndarray) -> np.ndarray:
        row, level = np.divmod(choices, 2)
        by_level = self._matrices.reshape(*self._matrices.shape[:2], 2, -1)
        return np.einsum(
            "cf,cfb->cb", self._hidden[row], by_level[self._group[row], :, level]
        )

    def backward(self, gradient: dict[str, np.ndarray], positions: int) -> np.ndarray:
        """Fill in the gradient of the output weights, and return that of all ``positions`` of the hidden layer."""
        self._choices *= 1 / self._totals
        self._odds.put(self._picks, self._picked - 1)
        by_logits = self._odds
        by_matrices = np.zeros_like(self._matrices)
        transposed = self._matrices.swapaxes(1, 2).copy()
        transposed[:, :, -1] = 0
        # The extra row stays zero, for the positions that are only context.
        by_hidden = np.zeros(
            (len(self._rows) + 1, self._hidden.shape[1]), by_logits.dtype
        )
        by_scored = by_hidden[:-1]
        for span, own in self._spans:
            by_matrices[own] += self._hidden[span].T.dot(by_logits[span])
            by_logits[span].dot(transposed[own], by_scored[span])
        by_groups, gradient["members"][:] = np.split(by_matrices, 2, axis=2)
        gradient["groups"][:] = by_groups.sum(axis=0)
        places = np.full(positions, len(self._rows))
        places[self._rows] = np.arange(len(self._rows))
        return by_hidden.take(places, axis=0)


class ForwardPass:
    """The model's pass over one batch: the natural ``log_probabilities`` of its symbols, and their ``texts``."""

    def __init__(
        self, shape: ModelShape, flat_weights: np.ndarray, batch: Batch
    ) -> None:
        self._shape = shape
        self._flat = flat_weights
        self._inputs = batch.inputs.ravel()
        weights = self._weights = shape.parts(flat_weights)
        self._distances = np.subtract.outer(
            np.arange(shape.window), np.arange(shape.window)
        )
        self._embedded = weights["embedding"].take(batch.inputs, axis=0)
        self._queries, self._keys = (
            _project(self._embedded, weights["query"]),
            self._embedded.swapaxes(1, 2).copy(),
        )
        self._causal_bias = np.where(
            self._distances >= 0, weights["distance_bias"][self._distances], -np.inf
        )
        self._attention = self._queries @ self._keys
        self._attention += self._causal_bias
        shares = _rows(self._attention)
        shares *= 1 / _exponentiate_in_place(shares, self._scores)
        self._context = self._attention @ self._embedded
        hidden = _project(self._context, weights["value"])
        hidden += self._embedded
        self._output = _HierarchicalSoftmax(weights, _rows(hidden), batch)
        self.log_probabilities, self.texts = (
            self._output.log_probabilities,
            batch.texts[self._output.order],
        )

    def _scores(self, positions: np.ndarray) -> np.ndarray:
        window, place = np.divmod(positions, self._shape.window)
        return (
            np.einsum("pf,pfk->pk", self._queries[window, place], self._keys[window])
            + self._causal_bias[place]
        )

    def gradient(self) -> np.ndarray:
        """Return the gradient of the summed negative log probabilities. This uses the pass up."""
        flat = np.zeros_like(self._flat)
        gradient = self._shape.parts(flat)
        by_embedded = self._output.backward(gradient, len(self._inputs)).reshape(
            self._embedded.shape
        )
        gradient["value"][:] = _outer_sum(self._context, by_embedded)
        by_context = _project(by_embedded, self._weights["value"].T)
        by_scores = by_context @ self._keys
        by_scores -= np.einsum("wpf,wpf->wp", by_context, self._context)[..., None]
        by_scores *= self._attention
        gradient["distance_bias"][:] = np.bincount(
            np.abs(self._distances).ravel(), by_scores.sum(axis=0).ravel()
        )
        by_queries = by_scores @ self._embedded
        gradient["query"][:] = _outer_sum(self._embedded, by_queries)
        by_embedded += _project(by_queries, self._weights["query"].T)
        by_embedded += by_scores.swapaxes(1, 2) @ self._queries
        by_embedded += self._attention.swapaxes(1, 2) @ by_context
        _scatter_add_rows(gradient["embedding"], self._inputs, _rows(by_embedded))
        return flat


def initial_weights(shape: ModelShape, symbol_counts: np.ndarray) -> np.ndarray:
    """Return weights that predict each symbol by its share of the positive ``symbol_counts``, whatever the context."""
    flat = np.zeros(
        sum(math.prod(part) for part in shape.layout().values()), np.float32
    )
    weights = shape.parts(flat)
    random = np.random.default_rng(0)
    weights["embedding"][:] = random.normal(0, 0.5, weights["embedding"].shape)
    for name in ("query", "value"):
        weights[name][:] = random.normal(
            0, 0.5 / math.sqrt(shape.width), weights[name].shape
        )
    weights["distance_bias"][:] = -np.log1p(np.arange(shape.window))
    counts = symbol_counts.reshape(shape.branches, shape.branches)
    weights["groups"][-1] = np.log(counts.sum(axis=1) / counts.sum())
    weights["members"][:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return flat
