"""Test benchmark decontamination against a brute-force n-gram matching query in SQL."""

from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    disable_broadcast,
    generate_text,
    run_duckdb_sql,
)
from tests.support import physical_plan, to_sorted_tuples
from tocsin.llm import queries
from tocsin.llm.decontamination import drop_contaminated, find_contamination
from tocsin.session import create_small_table

BENCHMARK_ITEM = " ".join(f"w{index}" for index in range(20))


def benchmark(spark, rows):
    return create_small_table(spark, rows, "item_id bigint, text string")


def assert_equals_sql(spark, data_dir):
    result_df = queries.benchmark_contamination(spark, data_dir)
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    actual = to_sorted_tuples(result_df)
    assert actual == run_duckdb_sql(queries.BENCHMARK_CONTAMINATION_SQL, **tables)
    assert {row[-1] for row in actual} == {False, True}
    return physical_plan(result_df)


def test_sample_data_matches_sql_without_udfs_or_shuffle_joins(spark, sample_dir):
    plan = assert_equals_sql(spark, sample_dir)
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "SortMergeJoin", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_edge_case_texts_short_items_and_overlaps_match_sql(spark, tmp_path, broadcast):
    words = BENCHMARK_ITEM.split()
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEM.upper().replace(" ", "_,\n"),
        " ".join(words[:12]),
        " ".join(words[7:]),
        " ".join(reversed(words)),
        " ".join([*words[:6], "changed", *words[7:]]),
        f"{' '.join(words[:13])} {generate_text(1, 247)}",
        f"{generate_text(1, 248)} {' '.join(words[:13])}",
        f"{BENCHMARK_ITEM} a {BENCHMARK_ITEM} two WORDS",
        "ÉCOLE x",
        "école x",
    ]
    items = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM,
        "A!",
        "two words",
        "École x",
        "again " * 14,
        "",
        "?!",
        None,
        "12 34 56",
        BENCHMARK_ITEM,
        "w3 w4 w5 w6",
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark(spark, [*enumerate(items), (0, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    with nullcontext() if broadcast else disable_broadcast(spark):
        assert_equals_sql(spark, str(tmp_path))


def test_spans_and_filtering_with_duplicate_or_null_ids(spark):
    corpus = documents(
        spark,
        [
            (1, "x a b y a b"),
            (1, "x a b y a b"),
            (None, "c d"),
            (2, "clean"),
            (2, "clean"),
        ],
    )
    benchmark_df = benchmark(spark, [(5, "a b"), (None, "c d")])
    result_df = find_contamination(corpus, benchmark_df).select(
        "doc_id", "spans.start", "item_ids", "n_hit"
    )
    assert to_sorted_tuples(result_df) == [
        (None, [0], [], 2),
        (1, [1, 4], ["5"], 4),
        (2, [], [], 0),
    ]
    assert to_sorted_tuples(
        drop_contaminated(corpus, benchmark_df)
    ) == to_sorted_tuples(corpus.filter("doc_id = 2"))


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)])
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    )
    assert to_sorted_tuples(result_df.select("n_words", "contaminated")) == [
        (20, False)
    ]
