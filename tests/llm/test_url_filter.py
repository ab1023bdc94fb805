"""Tests for URL filtering against a brute-force reference. All URLs are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.corpus import run_duckdb_sql, override_arrow_batch_size
from tests.support import physical_plan, to_sorted_tuples
from tocsin.llm import queries
from tocsin.llm.frames import compute_range_boundaries, range_partition_id
from tocsin.llm.url_filter import classify_urls
from tocsin.session import overridden, create_small_table

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def judge(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_sample_data_matches_duckdb_without_broadcast(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert to_sorted_tuples(result_df) == run_duckdb_sql(
        queries.URL_VERDICTS_SQL, pages=pq.read_table(f"{sample_dir}/pages.parquet")
    )
    assert "Broadcast" not in physical_plan(result_df)


def test_nested_rules_across_range_partitions_and_batches(spark):
    rng = random.Random(0)

    def generate_host():
        return ".".join(
            rng.choices(
                ["a", "b", "ab", "a-b", "a0", "É", "😀", ""], k=rng.randint(1, 4)
            )
        )

    def generate_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        f"http://{generate_host().upper()}{generate_path()}{rng.choice(['', '?/x', '#y'])}"
        for _ in range(1500)
    ]
    urls += [
        None,
        "",
        "a.b/x",
        "://",
        "http://a",
        "http://a?x",
        "http://a:80/x",
        "x?u=http://b/",
    ]
    urls.append("http://a/" + "x" * 10**5)
    with override_arrow_batch_size(spark, 7):
        actual = to_sorted_tuples(
            classify_urls(
                create_small_table(spark, [*enumerate(urls)], PAGES),
                create_small_table(spark, rules, RULES),
            )
        )
    assert actual == [
        (page_id, url, *judge(url, rules)) for page_id, url in enumerate(urls)
    ]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    pages_df = create_small_table(
        spark, [(None, "http://a/x")] * 2 + [(1, "http://b/")], PAGES
    )
    pages_df = pages_df.withColumns(
        {"key": lit(7), "row": lit(8), "Verdict": lit("old")}
    )
    rules_df = create_small_table(
        spark,
        [("A", None, "allow"), (None, "/", "allow"), ("b", "/", None), ("b", "/", "?")],
        RULES,
    )
    classified_df = classify_urls(pages_df, rules_df, default_verdict="block").drop(
        "url", "host", "path"
    )
    assert to_sorted_tuples(classified_df) == [(None, 7, 8, "a", "allow")] * 2 + [
        (1, 7, 8, None, "block")
    ]
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()
    assert (
        classify_urls(pages_df, rules_df.limit(0)).filter("verdict = 'allow'").count()
        == 3
    )


def test_skewed_host_is_spread_across_partitions(spark):
    pages_df = spark.range(4000).withColumn("url", lit("http://hot.test/"))
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        classified_df = classify_urls(
            pages_df, create_small_table(spark, [("test", "/", "block")], RULES)
        )
        partition_counts = to_sorted_tuples(
            classified_df.groupBy(spark_partition_id(), "verdict").count()
        )
    assert {verdict for _, verdict, _ in partition_counts} == {"block"} and max(
        count for _, _, count in partition_counts
    ) < 2400


def test_range_partition_id_counts_boundaries_at_or_below_value(spark):
    df = spark.range(-50, 50)
    boundaries = compute_range_boundaries(df, "id", 7)
    actual = to_sorted_tuples(
        df.select("id", range_partition_id(col("id"), boundaries))
    )
    assert len(boundaries) == 6 and actual == [
        (value, sum(boundary <= value for boundary in boundaries))
        for value in range(-50, 50)
    ]
