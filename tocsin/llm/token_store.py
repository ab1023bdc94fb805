"""A directory of raw token ids, with a minimal perfect hash index for constant-time document lookup.

``shards/N.ids``
    Raw little-endian token ids, in the narrowest type that fits the vocabulary. Read in order of N, the shards hold
    the whole corpus in ascending ``doc_id`` order and can be memory-mapped.
``index/N.mph``
    The index for documents whose key hashes to partition N. The level count, bitmap word count, level bounds and
    perfect hash bitmaps are stored as little-endian 64-bit words, followed by one ``SLOT_DTYPE`` record per document.
``manifest``
    A Parquet row with the id type and the number of index partitions. It is written last, as the commit marker.

A slot's fingerprint is a bijective hash of its key, so unknown keys are always detected. Executors access the files
through ``pyarrow.fs``. Each file is renamed to its final path only once complete, so tasks are safe to retry.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, spark_partition_id

from tocsin.folders import Folder
from tocsin.llm.frames import estimate_text_partitions, sanitize_text
from tocsin.llm.perfect_hash import WORD_DTYPE, PerfectHash
from tocsin.llm.ragged import (
    to_binary_array,
    bounded_batches,
    lengths_to_bounds,
    flatten,
    splitmix64,
)
from tocsin.llm.tokenization import ID_TYPE, Encoder, narrowest_id_type
from tocsin.operators.lookups import join_lookup
from tocsin.operators.sequences import Sequences
from tocsin.session import materialize

SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
        ("offset", "<u8"),
        ("start", "<u8"),
    ]
)
"""A document's index entry: ``offset`` is its token offset within its shard, and ``start`` within the whole store."""

_LOCATION_FIELDS = SLOT_DTYPE.names[1:]
_ENTRY_SCHEMA = "doc_id bigint, shard bigint, n_tokens bigint, offset bigint"
_SLICE_BYTES = 8 * 2**20
_TOKENS_PER_READ = 2**21


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_attempt-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _read(
    file: pa.NativeFile, dtype: np.dtype, count: int, byte_offset: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, int(byte_offset)), dtype, count
    )


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return splitmix64(doc_ids.astype(np.int64).view(np.uint64))


@dataclass(frozen=True)
class TokenStore:
    """A handle to an existing token store, returned by :func:`write_token_store` or :meth:`open`."""

    path: str
    id_type: str
    index_parts: int

    @staticmethod
    def open(spark: SparkSession, path: str) -> TokenStore:
        manifest = spark.read.parquet(f"{path}/manifest").first()
        return TokenStore(path, manifest.id_type, manifest.index_parts)

    def _parts(self, doc_ids: np.ndarray) -> np.ndarray:
        return (_hash_doc_ids(doc_ids) % np.uint64(self.index_parts)).astype(np.int64)

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add a ``part`` column with the index partition of each ``doc_id``."""

        def get_partition_ids(doc_ids: pa.Array) -> pa.Array:
            return pa.array(self._parts(doc_ids.to_numpy()))

        return df.withColumn("part", arrow_udf(get_partition_ids, "bigint")("doc_id"))

    def write_index_part(self, part_key: pa.Table, entries: pa.Table) -> pa.Table:
        """Write the index file for one partition."""
        fingerprints = _hash_doc_ids(entries["doc_id"].to_numpy())
        perfect_hash = PerfectHash.build(fingerprints)
        slots = np.empty(len(entries), SLOT_DTYPE)
        fields = [
            fingerprints,
            *(entries[name].to_numpy() for name in _LOCATION_FIELDS),
        ]
        slots[perfect_hash.slots(fingerprints)] = np.rec.fromarrays(fields, SLOT_DTYPE)
        header = np.array(
            [
                len(perfect_hash.bounds) - 1,
                len(perfect_hash.words),
                *perfect_hash.bounds,
            ],
            WORD_DTYPE,
        )
        with _open_atomic_output(
            f"{self.path}/index/{part_key['part'][0].as_py():06d}.mph"
        ) as file:
            file.write(
                header.tobytes() + perfect_hash.words.tobytes() + slots.tobytes()
            )
        return part_key

    def _locate_in_part(self, part: int, doc_ids: np.ndarray) -> pa.RecordBatch:
        """Look up keys in one index partition, dropping those without a matching fingerprint."""
        with _open_input_file(f"{self.path}/index/{part:06d}.mph") as file:
            n_levels, n_words = _read(file, WORD_DTYPE, 2, 0).tolist()
            bounds, words = np.split(
                _read(
                    file, WORD_DTYPE, n_levels + 1 + n_words, 2 * WORD_DTYPE.itemsize
                ),
                [n_levels + 1],
            )
            slot_ids = PerfectHash.of_levels(words, bounds).slots(
                _hash_doc_ids(doc_ids)
            )
            doc_ids, slot_ids = doc_ids[slot_ids >= 0], slot_ids[slot_ids >= 0]
            start, stop = (
                (slot_ids.min(), slot_ids.max() + 1) if len(slot_ids) else (0, 0)
            )
            byte_offset = (
                3 + n_levels + n_words
            ) * WORD_DTYPE.itemsize + start * SLOT_DTYPE.itemsize
            slots = _read(file, SLOT_DTYPE, stop - start, byte_offset)[slot_ids - start]
        found = slots["fingerprint"] == _hash_doc_ids(doc_ids)
        return pa.record_batch(
            {
                "doc_id": doc_ids[found],
                **{
                    name: slots[name][found].astype(np.int64)
                    for name in _LOCATION_FIELDS
                },
            }
        )

    def locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up the location of each ``doc_id`` that is present in the store."""
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            parts = self._parts(doc_ids)
            for part in np.unique(parts):
                yield self._locate_in_part(part, doc_ids[parts == part])

    def fetch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append token ids to document locations, coalescing reads of adjacent documents in a shard."""
        id_type = np.dtype(self.id_type)
        for batch in filter(len, batches):
            shard, n_tokens, offset = (
                batch[name].to_numpy() for name in ("shard", "n_tokens", "offset")
            )
            is_boundary = (np.diff(shard) != 0) | (np.diff(offset) != n_tokens[:-1])
            is_boundary |= np.diff(offset // _TOKENS_PER_READ) != 0
            for start, stop in itertools.pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
            ):
                bounds = lengths_to_bounds(n_tokens[start:stop])
                with _open_input_file(
                    f"{self.path}/shards/{shard[start]:06d}.ids"
                ) as file:
                    token_ids = _read(
                        file, id_type, bounds[-1], offset[start] * id_type.itemsize
                    )
                yield batch[start:stop].append_column(
                    "ids", to_binary_array(token_ids.astype(ID_TYPE), bounds)
                )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Read one document's token ids without Spark, e.g. in a data loader. Return ``None`` for an unknown id."""
        key = pa.record_batch({"doc_id": pa.array([doc_id], pa.int64())})
        return next(
            (
                flatten(batch["ids"], ID_TYPE)[0]
                for batch in self.fetch(self.locate([key]))
            ),
            None,
        )


def read_documents(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Read doc_id, shard, n_tokens, offset, start and ids from the store for each ``doc_id`` in ``keys``.

    Keys are deduplicated, and null or unknown keys are dropped. Only keys and locations are shuffled, never token ids.
    """
    lookup_keys = store.with_part(
        keys.select(col("doc_id").cast("bigint")).dropna().distinct()
    )
    partitioned_keys = lookup_keys.repartitionByRange(
        "part", "doc_id"
    ).sortWithinPartitions("part")
    locations = materialize(
        partitioned_keys.mapInArrow(store.locate, f"{_ENTRY_SCHEMA}, start bigint")
    )
    n_partitions = math.ceil(
        (locations.select(F.sum("n_tokens")).first()[0] or 1) / (8 * _TOKENS_PER_READ)
    )
    sorted_locations = locations.repartitionByRange(
        n_partitions, "start"
    ).sortWithinPartitions("start")
    return sorted_locations.mapInArrow(
        store.fetch, f"{_ENTRY_SCHEMA}, start bigint, ids binary"
    )


def _write_shards(
    documents: DataFrame,
    encoder: Encoder,
    path: str,
    id_type: np.dtype,
    shard_bytes: int,
) -> DataFrame:
    """Write one shard per ``doc_id`` range partition, and return each document's location in its shard."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = bounded_batches(batches, "text", _SLICE_BYTES)
        for shard, shard_batches in itertools.groupby(
            slices, key=lambda batch: batch["shard"][0].as_py()
        ):
            tokens_written, previous_id = 0, None
            with _open_atomic_output(f"{path}/shards/{shard:06d}.ids") as file:
                for batch in shard_batches:
                    doc_ids = batch["doc_id"].to_numpy()
                    deduped = batch.filter(
                        np.concatenate(
                            [[doc_ids[0] != previous_id], doc_ids[1:] != doc_ids[:-1]]
                        )
                    )
                    token_ids, bounds = encoder.encode(deduped["text"])
                    file.write(token_ids.astype(id_type).tobytes())
                    locations = {
                        "n_tokens": np.diff(bounds),
                        "offset": tokens_written + bounds[:-1],
                    }
                    yield pa.record_batch(
                        {
                            "doc_id": deduped["doc_id"],
                            "shard": deduped["shard"],
                            **locations,
                        }
                    )
                    tokens_written, previous_id = (
                        tokens_written + len(token_ids),
                        doc_ids[-1],
                    )

    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    ).dropna()
    partitioned = texts.repartitionByRange(
        estimate_text_partitions(documents, shard_bytes), "doc_id"
    )
    ordered = partitioned.sortWithinPartitions("doc_id", "text").withColumn(
        "shard", spark_partition_id().cast("bigint")
    )
    return materialize(ordered.mapInArrow(write_partition, _ENTRY_SCHEMA))


def write_token_store(
    documents: DataFrame,
    encoder: Encoder,
    path: str,
    shard_bytes: int = 64 * 2**20,
    keys_per_part: int = 2**16,
) -> TokenStore:
    """Tokenize ``documents`` (doc_id, text) into a new store, with roughly ``shard_bytes`` of text per shard.

    ``path`` must be an absolute path or URI shared by all executors, and must not already exist.

    A null or empty text is stored as just the end token id, and long texts are not truncated. Rows with a null
    ``doc_id`` are dropped, and duplicate ids are resolved by keeping the text that sorts first. Empty input produces
    an empty store, and other columns are ignored.
    """
    spark = documents.sparkSession
    if Folder(spark, path).exists():
        raise FileExistsError(f"{path} exists already")
    id_type = narrowest_id_type(encoder.vocabulary_size)
    entries = _write_shards(documents, encoder, path, id_type, shard_bytes)
    n_documents = entries.count()
    shard_sizes = materialize(
        entries.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    shard_ends = (
        Sequences.of(shard_sizes, [], ["shard"]).running_sum("end", col("size")).rows
    )
    entries = join_lookup(
        entries, shard_ends.selectExpr("shard", "end - size AS shard_start"), ["shard"]
    )
    entries = entries.withColumn("start", col("shard_start") + col("offset"))

    store = TokenStore(
        path, id_type.str, max(1, math.ceil(n_documents / keys_per_part))
    )
    all_parts = spark.range(store.index_parts).toDF("part").groupBy("part")
    cogrouped = all_parts.cogroup(store.with_part(entries).groupBy("part"))
    written_parts = cogrouped.applyInArrow(
        lambda key, group: store.write_index_part(key, group), "part bigint"
    )
    written_parts.select(
        lit(store.id_type).alias("id_type"), F.count("part").alias("index_parts")
    ).write.parquet(f"{path}/manifest")
    return store
