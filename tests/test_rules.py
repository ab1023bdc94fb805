"""Test rule files, user-defined SQL rules and hand-written rules. The malformed and malicious rules are synthetic."""

import os
import re

import duckdb
import pytest
from tests.deployment import message
from tests.support import (
    assert_matches_sql,
    at,
    database,
    physical_plan,
    to_sorted_tuples,
    write_tables,
)
from tocsin.operators.rules import join_as_of_arrival
from tocsin.plans.jobs.queries import job_custom_rule_alarms
from tocsin.plans.matching import queries as matching
from tocsin.sinks.tables import VersionedTable


@pytest.mark.parametrize(
    "query",
    [matching.match_first_rule, matching.match_all_rules, matching.match_type_scoped],
)
def test_matching_is_compiled_and_does_not_shuffle_messages(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    plan_above_scan = plan.split("FileScan")[0]
    assert "BroadcastHashJoin" in plan_above_scan
    assert not any(
        keyword in plan_above_scan
        for keyword in ("Exchange", "lambdafunction", "Python", "NestedLoop")
    )


def test_as_of_join_adds_time_bucket_to_join_key_for_long_history(spark):
    validity_exprs = (
        "timestamp_seconds(10 * id) AS valid_from",
        "timestamp_seconds(nullif(10 * id + 10, 50000)) AS valid_to",
    )
    versions_df = spark.range(5000).selectExpr(
        "'a' AS alarm_id", "id AS version", *validity_exprs
    )
    arrival_times = range(-7, 51_000, 97)
    messages_df = spark.range(
        arrival_times.start, arrival_times.stop, arrival_times.step
    )
    messages_df = messages_df.selectExpr(
        "id", "'a' AS alarm_id", "timestamp_seconds(id) AS received_at"
    )
    joined_df = join_as_of_arrival(messages_df, versions_df, "alarm_id").select(
        "id", "version"
    )
    assert re.search(r"HashJoin \[[^\]]*_bucket", physical_plan(joined_df))
    assert dict(to_sorted_tuples(joined_df)) == {
        second: min(second // 10, 4999) if second >= 0 else None
        for second in arrival_times
    }


def test_custom_rule_results_match_duckdb(spark, sample_dir, tmp_path):
    metrics_sql = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}"
        for name in ("jitter", "time_cost", "dns_cost")
    )
    rule_queries, invalid_rule_ids = [], []
    with database(sample_dir) as connection:
        rules = connection.sql(
            "FROM custom_rules ORDER BY priority DESC NULLS LAST, rule_id"
        ).fetchall()
        for rank, (rule_id, _, condition, detail) in enumerate(rules):
            sql = f"""SELECT seq, '{rule_id}' AS rule_id, ({detail}) AS detail, {rank} AS place
                      FROM (SELECT * REPLACE ({metrics_sql}) FROM probe_messages) WHERE ({condition})"""
            try:
                connection.sql(sql).fetchall()
                rule_queries.append(sql)
            except duckdb.Error:
                invalid_rule_ids.append((rule_id,))
    first_match_sql = f"""SELECT seq, rule_id, detail AS alarm_info_detail FROM ({" UNION ALL ".join(rule_queries)})
                  QUALIFY place = min(place) OVER (PARTITION BY seq)"""
    assert assert_matches_sql(
        matching.match_custom_rules(spark, sample_dir, str(tmp_path)),
        first_match_sql,
        sample_dir,
    )
    assert to_sorted_tuples(
        VersionedTable(spark, f"{tmp_path}/unusable_rules").read().select("rule_id")
    ) == sorted(invalid_rule_ids)
    all_matches_sql = f"""SELECT seq, rule_id, id, alarm_id, test_time,
                           if(rule_id IS NULL, alarm_info_detail, detail) AS alarm_info_detail
                    FROM probe_messages LEFT JOIN ({" UNION ALL ".join(rule_queries)}) USING (seq)
                    WHERE coalesce(rule_id, probe_messages.alarm_info_detail) IS NOT NULL"""
    assert assert_matches_sql(
        job_custom_rule_alarms(spark, sample_dir), all_matches_sql, sample_dir
    )


def test_only_deterministic_row_level_expressions_are_accepted(spark, tmp_path):
    invalid_exprs = [
        "jitter",
        "rand() > 0",
        "max(jitter) > 1",
        "lag(seq) OVER (ORDER BY seq) > 1",
        "explode(array(true))",
    ]
    invalid_exprs += [
        "seq IN (SELECT 1)",
        "received_at < now()",
        "true) OR (true",
        "jitter > 1 oops",
        "*",
        "id RLIKE '('",
    ]
    invalid_exprs += [
        "reflect('java.lang.System', 'getProperty', 'os.name') > ''",
        "isnull(raise_error('no'))",
    ]
    valid_exprs = [
        "int(id) > 5",
        "jitter / 0 > 1",
        "id = 'select now()' -- a note",
        "jitter IS NULL",
    ]
    rules = [
        {
            "rule_id": f"{index:02}",
            "condition_sql": condition,
            "detail_sql": "'task ' || id",
        }
        for index, condition in enumerate(valid_exprs + invalid_exprs)
    ]
    rows = [
        message(1, id="x"),
        message(2, id="7"),
        message(3, id=None, jitter=float("nan")),
    ]
    data_dir = write_tables(tmp_path, probe_messages=rows, custom_rules=rules)
    assert to_sorted_tuples(matching.match_custom_rules(spark, data_dir, data_dir)) == [
        (2, "00", "task 7"),
        (3, "03", None),
    ]
    reported_df = (
        VersionedTable(spark, f"{data_dir}/unusable_rules").read().select("rule_id")
    )
    assert to_sorted_tuples(reported_df) == [
        (rule["rule_id"],) for rule in rules[len(valid_exprs) :]
    ]


@pytest.mark.parametrize("details", [("timeout", "fine"), ("fine", "timeout")])
def test_rule_that_fails_on_any_message_is_reported(spark, tmp_path, details):
    conditions = [
        "regexp_extract(alarm_info_detail, 'timeout') <> ''",
        "jitter > 1",
        "1 = " + "1" * 17 * 2**20,
    ]
    rules = [
        {"rule_id": rule_id, "condition_sql": sql, "detail_sql": "id"}
        for rule_id, sql in zip("abc", conditions)
    ]
    rows = [
        message(seq, alarm_info_detail=detail) for seq, detail in enumerate(details)
    ]
    data_dir = write_tables(tmp_path, probe_messages=rows, custom_rules=rules)
    assert to_sorted_tuples(matching.match_custom_rules(spark, data_dir, data_dir)) == [
        (0, "b", "2"),
        (1, "b", "2"),
    ]
    assert to_sorted_tuples(
        VersionedTable(spark, f"{data_dir}/unusable_rules").read().select("rule_id")
    ) == [("a",), ("c",)]
