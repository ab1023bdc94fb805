"""Sequence packing that fills training sequences while balancing their compute cost.

With attention masked at document boundaries, a chunk of ``n`` tokens costs ``n`` in the dense layers and a multiple of
``n * n`` in attention. Chunks are greedily assigned, longest first, to the lowest-cost sequence with enough capacity,
so short chunks end up in sequences with fewer long ones.

Documents are hash-partitioned and packed in pools of a few thousand to avoid skew by source or document length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from tocsin.llm.frames import estimate_text_partitions, sanitize_text
from tocsin.llm.ragged import to_binary_array, bounded_batches, lengths_to_bounds
from tocsin.llm.tokenization import ID_TYPE, Encoder

_POOL_BYTES = 8 * 2**20
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "cost double, ids binary"
)


@dataclass(frozen=True)
class SequenceBudget:
    """The token capacity and compute cost model of a sequence.

    ``attention_parity`` is the chunk length at which attention costs as much as the rest of the model. In a standard
    transformer with causal attention, this is about twelve times the hidden size.
    """

    capacity: int = 2048
    attention_parity: int = 12 * 768

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        return length + length * length / self.attention_parity


class _OpenSequences:
    """Tracks one pool's sequences by cost. Those too full for the current chunk are deferred until a chunk fits."""

    def __init__(self, count: int, budget: SequenceBudget) -> None:
        self._budget = budget
        self._by_cost = [(0.0, seq_idx, 0) for seq_idx in range(count)]
        self._by_fill: list[tuple[int, float, int]] = []

    def place(self, length: int) -> tuple[int, int, int]:
        """Assign ``length`` tokens to the lowest-cost sequence that fits them, or else fill the least full sequence.

        Return (number of tokens placed, sequence index, offset).
        """
        max_fill = self._budget.capacity - length
        while self._by_fill and self._by_fill[0][0] <= max_fill:
            fill, cost, seq_idx = heapq.heappop(self._by_fill)
            heapq.heappush(self._by_cost, (cost, seq_idx, fill))
        while self._by_cost and self._by_cost[0][2] > max_fill:
            cost, seq_idx, fill = heapq.heappop(self._by_cost)
            heapq.heappush(self._by_fill, (fill, cost, seq_idx))
        if self._by_cost:
            cost, seq_idx, fill = heapq.heappop(self._by_cost)
        else:
            fill, cost, seq_idx = heapq.heappop(self._by_fill)
        num_placed = min(length, self._budget.capacity - fill)
        heapq.heappush(
            self._by_cost,
            (cost + self._budget.cost(num_placed), seq_idx, fill + num_placed),
        )
        return num_placed, seq_idx, fill


def pack_balanced(
    lengths: Sequence[int], budget: SequenceBudget
) -> list[tuple[int, int, int, int, int]]:
    """Pack documents into the fewest sequences, and return (document, start, length, sequence, offset) per chunk.

    A document is split only if it fits in no sequence, in which case the remainder is requeued by length.
    """
    sequences = _OpenSequences(-(-sum(lengths) // budget.capacity), budget)
    queue = sorted((-length, doc_idx, 0) for doc_idx, length in enumerate(lengths))
    chunks = []
    while queue:
        negative_length, doc_idx, start = heapq.heappop(queue)
        num_placed, seq_idx, offset = sequences.place(-negative_length)
        chunks.append((doc_idx, start, num_placed, seq_idx, offset))
        if num_placed < -negative_length:
            heapq.heappush(
                queue, (negative_length + num_placed, doc_idx, start + num_placed)
            )
    return sorted(chunks)


def pack_documents(
    docs_df: DataFrame,
    encoder: Encoder,
    budget: SequenceBudget = SequenceBudget(),
    task_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Encode and pack ``docs_df`` (doc_id, text), returning one row per chunk with its sequence position and ``ids``.

    Every token belongs to exactly one chunk, and each pool needs less than one sequence of padding. Sequence ids are
    unique but not consecutive, and do not depend on the order or partitioning of the input.

    Null or empty texts consist of only the end token, and long texts are split into as many chunks as needed. Length
    ties are broken by ``doc_id`` and cost ties by sequence index. Duplicate rows are packed separately, null document
    ids are preserved, empty input returns no rows, and extra columns are ignored.
    """

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for pool in bounded_batches(batches, "text", _POOL_BYTES):
            ids, bounds = encoder.encode(pool["text"])
            token_counts = np.diff(bounds)
            doc_idx, start, length, seq_idx, offset = np.array(
                pack_balanced(token_counts.tolist(), budget)
            ).T
            yield pa.record_batch(
                {
                    "doc_id": pool["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": token_counts[doc_idx],
                    "sequence_id": (pool["part"][0].as_py() << 32)
                    + num_sequences
                    + seq_idx,
                    "offset": offset,
                    "cost": budget.cost(length),
                    "ids": to_binary_array(ids, lengths_to_bounds(length)),
                }
            )
            num_sequences += seq_idx.max() + 1

    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    partitioned_df = texts_df.repartition(
        estimate_text_partitions(docs_df, task_bytes), "doc_id", "text"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text").withColumn(
        "part", spark_partition_id()
    )
    return sorted_df.mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    chunks_df: DataFrame, pad_id: int, budget: SequenceBudget = SequenceBudget()
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with its ``ids``, chunk ``lengths`` and total ``cost``.

    Each sequence is padded to capacity unless its length is already a power of two.
    """
    chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "members"
    )
    seqs_df = chunks_df.groupBy("sequence_id").agg(
        chunks, F.sum("length").alias("fill"), F.sum("cost").alias("cost")
    )
    pad_length = (
        when(bit_count("fill") == 1, 0)
        .otherwise(budget.capacity - col("fill"))
        .cast("int")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    ids = aggregate("members.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return seqs_df.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        col("members.length").alias("lengths"),
        "cost",
    )
