"""Multi-label toxicity classification with a linear classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each classifier is a sparse logistic model over a text's words and word prefixes, plus the probabilities from all
earlier classifiers. In training those probabilities are out-of-fold predictions, so their weights reflect performance
on unseen text. Feature values use term frequency capped at three, with no length normalization, so an insult has the
same weight in a long text as in a short one, and more than an incidental word.

The chain is fitted on a bounded sample of labelled rows, and then applied to whole texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    pmod,
    xxhash64,
)

from tocsin.llm import sparse_logistic
from tocsin.llm.frames import sanitize_text, make_text_udf
from tocsin.llm.ragged import (
    NOT_WHITE_SPACE,
    EncodedWords,
    to_binary_array,
    bounded_batches,
    lengths_to_bounds,
    flatten,
    row_indices,
)
from tocsin.llm.sparse_logistic import SparseColumn, sigmoid
from tocsin.session import materialize

# Alphanumeric runs and ASCII punctuation runs form separate token classes.
_BYTE_CLASSES = bytes(
    1 if byte >= 128 or chr(byte).isalnum() else 2 * NOT_WHITE_SPACE[byte]
    for byte in range(256)
)
_PREFIX_LENGTHS = range(3, 8)
_SLICE_BYTES = 4 * 2**20
# Chi-squared critical value at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
_MIN_EXAMPLES = 3
_MAX_USES = 3
_UNKNOWN = -1
_SPARSE_ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f4")])


def _word_features(words: pa.Array) -> pa.Array:
    """Return all lowercased words with a trailing space, followed by their prefixes of length 3, 4, and so on."""
    terminated = pc.binary_join_element_wise(pc.utf8_lower(words), "", " ")
    return pa.concat_arrays(
        [
            terminated,
            *(pc.utf8_slice_codeunits(terminated, 0, n) for n in _PREFIX_LENGTHS),
        ]
    )


def _present(
    words: EncodedWords, feature_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature id and value of each feature found. Null ``feature_ids`` are skipped."""
    ids_by_word = (
        feature_ids.fill_null(-1).to_numpy().reshape(len(_PREFIX_LENGTHS) + 1, -1).T
    )
    is_valid = ids_by_word >= 0
    # The longer prefixes of a short word equal the word itself, so exclude them to avoid double counting.
    is_valid[:, 1:] &= ids_by_word[:, 1:] != ids_by_word[:, :1]
    packed_ids = to_binary_array(
        ids_by_word[is_valid].astype(np.int64), lengths_to_bounds(is_valid.sum(axis=1))
    )
    features, word_bounds = flatten(packed_ids.take(words.codes), np.int64)
    pairs, counts = np.unique(
        row_indices(word_bounds[words.bounds]) << 32 | features, return_counts=True
    )
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.log2(1 + np.minimum(counts, _MAX_USES), dtype=np.float32),
    )


def _find_present_features(
    texts: pa.Array, features: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = EncodedWords.of(texts, _BYTE_CLASSES)
    return _present(words, pc.index_in(_word_features(words.distinct), features))


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Each category's ``weights`` cover the intercept, the earlier categories and the ``features``."""

    categories: tuple[str, ...]
    features: tuple[str, ...]
    weights: tuple[np.ndarray, ...]

    def _predict(self, texts: pa.Array) -> pa.Array:
        rows, feature_ids, values = _find_present_features(
            texts, pa.array(self.features, pa.string())
        )
        inputs = [np.ones(len(texts))]
        for weights in self.weights:
            chained, lexical = np.split(weights, [len(inputs)])
            inputs.append(
                sigmoid(
                    chained @ inputs
                    + np.bincount(rows, lexical[feature_ids] * values, len(texts))
                )
            )
        return pa.StructArray.from_arrays(inputs[1:], self.categories)

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities. Null and empty texts are scored as having no features."""
        fields = ", ".join(f"`{category}`: double" for category in self.categories)
        return make_text_udf(self._predict, f"struct<{fields}>", _SLICE_BYTES)(
            sanitize_text(text)
        )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    """Return the ``text`` and ``labels`` array of at most ``max_rows`` documents, sampled by a hash of ``doc_id``."""
    aggs = [
        coalesce(F.max((col(name).cast("int") > 0).cast("int")), lit(_UNKNOWN))
        for name in categories
    ]
    labelled = (
        labels.groupBy("doc_id")
        .agg(array(*aggs).alias("labels"))
        .filter(array_max("labels") > _UNKNOWN)
    )
    labelled = labelled.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled = labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .filter(col("text").isNotNull())
    )
    return texts.groupBy("doc_id", "labels").agg(
        sanitize_text(F.min("text")).alias("text")
    )


def _label_matrix(labels: pa.Array, categories: int) -> np.ndarray:
    return pc.list_flatten(labels).to_numpy().reshape(-1, categories)


def _count_features(
    batches: Iterable[pa.RecordBatch], categories: int
) -> Iterator[pa.RecordBatch]:
    """Count the negative and positive texts that contain each feature, per category."""
    for batch in bounded_batches(batches, "text", _SLICE_BYTES // 2):
        words = EncodedWords.of(batch["text"], _BYTE_CLASSES)
        encoded = _word_features(words.distinct).dictionary_encode()
        rows, feature_ids, _ = _present(words, encoded.indices)
        counts = {
            f"label{value}_of{category}": np.bincount(
                feature_ids[labels[rows] == value], minlength=len(encoded.dictionary)
            )
            for category, labels in enumerate(
                _label_matrix(batch["labels"], categories).T
            )
            for value in (0, 1)
        }
        yield pa.record_batch({"feature": encoded.dictionary, **counts})


def _signed_chi_squared(
    negative_hits, positive_hits, negatives: float, positives: float
):
    """Compute feature-label chi-squared from arrays or columns of counts, signed by the direction of association."""
    total = negatives + positives
    doc_freq = negative_hits + positive_hits
    cross_diff = positive_hits * negatives - negative_hits * positives
    magnitude = (
        F.abs(cross_diff) if isinstance(cross_diff, Column) else np.abs(cross_diff)
    )
    return (
        total
        * cross_diff
        * magnitude
        / (doc_freq * (total - doc_freq) * negatives * positives + 1)
    )


def _select_candidate_features(
    sample: DataFrame, categories: int, max_per_category: int
) -> list[str]:
    """Return the features most positively associated with each category, in descending chi-squared order."""
    count_cols = [
        f"label{value}_of{category}"
        for category in range(categories)
        for value in (0, 1)
    ]
    schema = ", ".join(["feature string", *(f"{name} bigint" for name in count_cols)])
    counts = sample.mapInArrow(partial(_count_features, categories=categories), schema)
    counts = counts.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    counts = materialize(
        counts.filter(array_max(array(*count_cols[1::2])) >= _MIN_EXAMPLES)
    )
    labels = _label_matrix(sample.select("labels").toArrow()["labels"], categories)
    selected: list[str] = []
    for y, neg_col, pos_col in zip(
        labels.T, count_cols[0::2], count_cols[1::2], strict=True
    ):
        chi2 = _signed_chi_squared(
            col(neg_col), col(pos_col), float((y == 0).sum()), float((y == 1).sum())
        )
        top = counts.filter(
            (chi2 >= _CHI_SQUARED_THRESHOLD) & (col(pos_col) >= _MIN_EXAMPLES)
        )
        top = top.orderBy(chi2.desc(), length("feature").desc(), "feature").limit(
            max_per_category
        )
        selected += [row.feature for row in top.collect()]
    return list(dict.fromkeys(selected))


def _build_design_matrix(
    sample: DataFrame, features: list[str], folds: int
) -> tuple[list[SparseColumn], pa.Table]:
    """Return a sparse column per feature, and a table with each row's ``labels`` and ``fold``."""

    def vectorize(texts: pa.Array) -> pa.Array:
        text_ids, *entries = _find_present_features(
            texts, pa.array(features, pa.string())
        )
        return to_binary_array(
            np.rec.fromarrays(entries, _SPARSE_ENTRY_DTYPE),
            np.searchsorted(text_ids, np.arange(len(texts) + 1)),
        )

    # Assign duplicate texts to the same fold to avoid leakage between folds.
    fold = pmod(xxhash64("text"), lit(folds)).alias("fold")
    feature_vector = make_text_udf(vectorize, "binary", _SLICE_BYTES)("text").alias(
        "present"
    )
    rows = (
        sample.select("doc_id", "labels", fold, feature_vector)
        .toArrow()
        .sort_by("doc_id")
    )
    entries, bounds = flatten(rows["present"].combine_chunks(), _SPARSE_ENTRY_DTYPE)
    order = np.argsort(entries["feature"], kind="stable")
    column_ends = np.cumsum(np.bincount(entries["feature"], minlength=len(features)))
    row_ids, values = (
        np.split(flat[order], column_ends)[:-1]
        for flat in (row_indices(bounds), entries["value"])
    )
    return [*zip(row_ids, values, strict=True)], rows


def _fit_category_classifier(
    inputs: list[SparseColumn],
    lexical: list[SparseColumn],
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit one classifier on the rows in ``train_mask``, using only features that are significant on those rows."""
    negative = train_mask & (labels == 0)
    positive = train_mask & (labels == 1)
    counts = np.array(
        [(negative[rows].sum(), positive[rows].sum()) for rows, _ in lexical], float
    ).reshape(-1, 2)
    chi2 = _signed_chi_squared(*counts.T, float(negative.sum()), float(positive.sum()))
    selected = np.concatenate(
        [
            np.ones(len(inputs), bool),
            (chi2 >= _CHI_SQUARED_THRESHOLD) & (counts[:, 1] >= _MIN_EXAMPLES),
        ]
    )
    columns = [
        column for column, keep in zip(inputs + lexical, selected, strict=True) if keep
    ]
    weights = np.zeros(len(selected))
    weights[selected] = sparse_logistic.fit(
        columns, labels, negative | positive, penalty
    )
    if not positive.any():
        weights[0] = -np.inf
    return weights


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_labelled_rows: int = 20_000,
    features_per_category: int = 2_000,
    folds: int = 4,
    penalty: float = 0.5,
) -> ClassifierChain:
    """Fit a chain over ``categories``, which are 0/1 columns of ``labels`` (doc_id, ...), in the order given.

    Uses at most ``max_labelled_rows`` of ``documents`` (doc_id, text), skipping rows with a null text or id. A null
    label excludes the row from that category's classifier only. Conflicting labels resolve to positive, and documents
    are deduplicated by id, keeping the lexicographically smallest text. A category with no positive examples (e.g.
    with empty input) always gets probability 0. Other columns are ignored.
    """
    sample = materialize(
        _sample_labelled_documents(documents, labels, categories, max_labelled_rows)
    )
    features = _select_candidate_features(
        sample, len(categories), features_per_category
    )
    lexical, rows = _build_design_matrix(sample, features, folds)
    fold_ids = rows["fold"].to_numpy()
    row_ids = np.arange(len(rows))
    inputs = [(row_ids, np.ones(len(rows)))]
    models = []
    for y in _label_matrix(rows["labels"], len(categories)).T:
        models.append(
            _fit_category_classifier(
                inputs, lexical, y, np.ones(len(rows), bool), penalty
            )
        )
        if len(models) == len(categories):
            break
        out_of_fold_probs = np.zeros(len(rows))
        for holdout_fold in range(folds):
            weights = _fit_category_classifier(
                inputs, lexical, y, fold_ids != holdout_fold, penalty
            )
            margins = sparse_logistic.compute_margins(
                inputs + lexical, weights, len(rows)
            )
            out_of_fold_probs = np.where(
                fold_ids == holdout_fold, sigmoid(margins), out_of_fold_probs
            )
        inputs.append((row_ids, out_of_fold_probs))
    active = np.flatnonzero(
        sum(model[offset:] != 0 for offset, model in enumerate(models, 1))
    )
    weights = [
        np.concatenate([model[:offset], model[offset:][active]])
        for offset, model in enumerate(models, 1)
    ]
    return ClassifierChain(
        tuple(categories),
        tuple(features[feature_id] for feature_id in active),
        tuple(weights),
    )


def drop_toxic(
    documents: DataFrame,
    chain: ClassifierChain,
    blocked_categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop documents whose probability exceeds ``threshold`` for any of ``blocked_categories``, keeping all columns.

    Each row, including duplicates, is scored independently on its full text. Rows exactly at the threshold are kept.
    """
    probabilities = chain.probabilities("text")
    return documents.filter(
        array_max(array(*[probabilities[name] for name in blocked_categories]))
        <= threshold
    )
