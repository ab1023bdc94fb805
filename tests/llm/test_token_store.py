"""Write/read round-trip tests for the token store."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    override_arrow_batch_size,
)
from tests.support import to_sorted_tuples
from tocsin.llm import queries
from tocsin.llm.perfect_hash import PerfectHash
from tocsin.llm.token_store import TokenStore, read_documents, write_token_store
from tocsin.llm.tokenization import ID_TYPE, Encoder, tokenizer_path

VOCABULARY = "byte_bpe_50k.json"


def encode_in_order(texts_by_id, end_id=0):
    """Tokenize documents in doc_id order, yielding (doc_id, start, n_tokens, ids) for each."""
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    start = 0
    for doc_id, text in sorted(texts_by_id.items()):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id],
            ID_TYPE,
        )
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


@pytest.mark.parametrize("count", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count, dtype=np.uint64) << np.uint64(40)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.words) <= 3.5 * count + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros(2, np.uint64))


def test_sample_data_matches_reference(spark, sample_dir):
    expected = encode_in_order(
        dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    actual = to_sorted_tuples(queries.stored_token_ids(spark, sample_dir))
    assert actual == [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected]


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_across_shards_and_index_partitions(
    spark, tmp_path, end_id, id_type
):
    rows = edge_case_rows() + [
        (100 + 2 * seed, generate_text(seed, seed)) for seed in range(30)
    ]
    corpus_df = documents(spark, rows + [(77, "zz")] * 5)
    path = str(tmp_path / "store")
    with override_arrow_batch_size(spark):
        write_token_store(
            corpus_df,
            Encoder(tokenizer_path(VOCABULARY), end_id),
            path,
            60_000,
            keys_per_part=2,
        )
        store = TokenStore.open(spark, path)
        actual = to_sorted_tuples(
            read_documents(
                store, corpus_df.select("doc_id").union(spark.range(200))
            ).drop("shard", "offset")
        )
    expected = list(
        encode_in_order(
            {doc_id: text for doc_id, text in rows if doc_id is not None}, end_id
        )
    )
    assert actual == [
        (doc_id, n_tokens, start, ids) for doc_id, start, n_tokens, ids in expected
    ]
    shards = [
        np.fromfile(shard_path, id_type)
        for shard_path in sorted((tmp_path / "store/shards").iterdir())
    ]
    assert len(shards) > 2 and np.concatenate(shards).astype(
        ID_TYPE
    ).tobytes() == b"".join(ids for *_, ids in expected)
    assert [store.get(doc_id).tobytes() for doc_id, *_ in expected] == [
        ids for *_, ids in expected
    ]
    assert all(store.get(missing_id) is None for missing_id in range(1000, 1300))


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    encoder = Encoder(tokenizer_path(VOCABULARY), 0)
    path = (tmp_path / "store").as_uri()
    store = write_token_store(documents(spark, []), encoder, path)
    assert store == TokenStore.open(spark, path) and store.get(1) is None
    assert read_documents(store, documents(spark, [(1, "")])).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), encoder, path)
