"""Test streaming job behaviour: output timing, side outputs, state expiry and rule reloading."""

import re
import threading
import time
from functools import partial
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error, udf

from tests.awkward_data import build_threshold_file
from tests.deployment import (
    PING_TEMPLATE,
    Deployment,
    alarm,
    crashing_after_each_write,
    message,
)
from tests.support import at, frame, limit_rows_per_task, to_sorted_tuples
from tocsin.jobs import alarm_feed, monitoring, rule_store, uploads
from tocsin.jobs.definition import drain_backlog
from tocsin.sinks.retention import RetainedAlarms
from tocsin.sinks.tables import VersionedTable
from tocsin.sources.rule_folder import read_rule_folder
from tocsin.streaming.job import StreamJob
from tocsin.streaming.ordering import OrderedFeed


def make_upload(offset, payload='[{"id":"2","alarm_id":"a","jitter":3}]', seconds=0):
    return {
        "shard": 0,
        "log_offset": offset,
        "received_at": at(seconds),
        "payload": payload,
    }


def test_rule_files_are_reloaded_while_job_runs(spark, tmp_path):
    rules_dir = tmp_path / "rules"
    rules_dir.mkdir()
    job = Deployment(
        spark,
        tmp_path,
        uploads.all_rules_alarms,
        partial(read_rule_folder, spark, str(rules_dir)),
    )
    bodies = [
        None,
        build_threshold_file("a", text="old "),
        build_threshold_file("a", text="new "),
        "half-written",
    ]
    with job.build().running("0 seconds") as (query,):
        for offset, body in enumerate(bodies):
            if body:
                (rules_dir / "a.drl").write_text(body)
            job.send([make_upload(offset)])
            query.processAllAvailable()
    assert to_sorted_tuples(
        job.output.read().select("log_offset", "alarm_info_detail")
    ) == [(1, "old 2"), (2, "new 2")]


def test_late_alarms_are_routed_to_side_table(spark, tmp_path):
    job = Deployment(spark, tmp_path, alarm_feed.late_drop)
    job.send(
        [alarm(1, 299_999), alarm(2, 5), alarm(3, 300_000, alarm_id="b"), alarm(4, 6)]
    ).catch_up()
    assert to_sorted_tuples(
        job.tables.table("late").read().select("seq", "high_ms")
    ) == [(4, 300_000)]


def test_notification_is_emitted_early_and_upserted_on_late_data(spark, tmp_path):
    job = Deployment(spark, tmp_path, alarm_feed.late_upsert)
    columns = ("alarm_count", "fired_seq", "task_ids")
    assert to_sorted_tuples(
        job.send(map(alarm, (2, 3, 4))).catch_up().select(*columns)
    ) == [(3, 4, ["2", "3", "4"])]
    assert to_sorted_tuples(
        job.send(map(alarm, (1, 5))).catch_up().select(*columns)
    ) == [(5, 3, ["3", "4", "5"])]


def test_event_time_timers_expire_for_idle_keys_and_count_dropped_rows(spark, tmp_path):
    job = Deployment(spark, tmp_path, alarm_feed.timer_event_time)
    assert (
        job.send(
            [
                alarm(1, 2000),
                alarm(2, 1000),
                alarm(3, 999),
                alarm(4, 6999, alarm_id="b"),
            ]
        )
        .catch_up()
        .isEmpty()
    )
    assert to_sorted_tuples(
        job.send([alarm(5, 5999), alarm(6, 7000, alarm_id="b")]).catch_up()
    ) == [("a", 1000, 2, 3, True)]
    assert to_sorted_tuples(job.tables.table("dropped_counts").read()) == [(0,), (1,)]


def test_wall_clock_timers_expire_without_further_input(spark, tmp_path):
    job = Deployment(spark, tmp_path, alarm_feed.timer_wall_clock, duration_ms=1500)
    start_time = time.time()
    job.send(
        [*map(alarm, (3, 1, 2)), alarm(4, alarm_id="b"), alarm(5, alarm_id=None)]
    ).catch_up()
    fired_df = job.send(map(alarm, (6, 7, 8, 9))).catch_up()
    assert to_sorted_tuples(
        fired_df.select("alarm_id", "first_seq", "alarm_count")
    ) == [("a", 1, 3), ("a", 6, 4)]
    for opened_at, expired_at in to_sorted_tuples(
        fired_df.select("opened_at", "expired_at")
    ):
        assert start_time <= opened_at.timestamp() <= expired_at.timestamp() - 1.5


def test_wall_clock_timer_persists_across_restart(spark, tmp_path):
    job = Deployment(
        spark, tmp_path, alarm_feed.timer_wall_clock, duration_ms=1000
    ).send(map(alarm, (1, 2, 3)))
    with job.build().running("1 day") as (query,):
        while not query.awaitTermination(0.1) and not query.lastProgress:
            continue
    assert job.output.read().isEmpty()
    assert to_sorted_tuples(job.catch_up().select("first_seq", "alarm_count")) == [
        (1, 3)
    ]


def test_silent_task_is_reported_on_timeout_and_updated_on_recovery(spark, tmp_path):
    job = Deployment(
        spark, tmp_path, monitoring.silent_tasks, [{"task_id": "2", "interval_min": 1}]
    )
    assert job.send([message(0), message(120, id="other")]).catch_up().isEmpty()
    assert to_sorted_tuples(job.send([message(121, id=None)]).catch_up()) == [
        ("2", 0, at(120), None)
    ]
    assert to_sorted_tuples(job.send([message(500)]).catch_up()) == [
        ("2", 0, at(120), at(500))
    ]


def test_deduplication_state_expires_one_hour_after_last_duplicate(spark, tmp_path):
    job = Deployment(spark, tmp_path, monitoring.drop_resends)
    job.send([message(0), message(1, id="once"), message(3600)]).catch_up()
    assert to_sorted_tuples(
        job.send([message(7200), message(10801)]).catch_up().select("seq")
    ) == [(0,), (1,), (10801,)]
    assert to_sorted_tuples(
        job.tables.state("recent_messages").read().select("id")
    ) == [("2",)]


@pytest.mark.parametrize(("task_rows", "scans"), [(1000, 1), (100, 2)])
def test_stored_backlog_is_scanned_only_for_skew_detection_and_deduplication(
    spark, tmp_path, task_rows, scans
):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = OrderedFeed._read
    count_row = udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    job = Deployment(spark, tmp_path, monitoring.drop_resends).send(
        message(seq, seq // 2) for seq in range(200)
    )
    read_patch = mock.patch.object(
        OrderedFeed,
        "_read",
        lambda feed, *names: original_read(feed, *names).filter(count_row()),
    )
    with read_patch, limit_rows_per_task(spark, task_rows):
        assert job.catch_up().count() == 100
    assert rows_read.value == 200 * scans


def test_deduplication_handles_nulls_duplicates_out_of_order_rows_and_empty_batches(
    spark, tmp_path
):
    job = Deployment(spark, tmp_path, monitoring.drop_resends)
    job.batch_limit = 1
    make_null_message = partial(
        message, test_time=None, id=None, alarm_id=None, jitter=float("nan")
    )
    assert job.send([]).catch_up().isEmpty()
    job.send([make_null_message(5000), make_null_message(5000)]).send([]).send(
        [message(1), message(2, received_at=None)]
    ).catch_up()
    job.send([]).catch_up()
    job.send([message(3, id="stray")]).catch_up()
    assert to_sorted_tuples(
        job.tables.state("recent_messages").read().selectExpr("timestamp_micros(tick)")
    ) == [(at(5000),)]
    deduplicated_df = job.send(
        [make_null_message(8600), message(8601), message(4999)]
    ).catch_up()
    assert to_sorted_tuples(deduplicated_df.select("seq")) == [
        (1,),
        (2,),
        (5000,),
        (8601,),
    ]
    assert to_sorted_tuples(job.tables.table("out_of_order").read().select("seq")) == [
        (3,),
        (4999,),
    ]


def test_landing_preserves_unknown_fields_and_ingests_once_regardless_of_lateness(
    spark, tmp_path
):
    job = Deployment(spark, tmp_path, uploads.land_uploads)
    record = make_upload(
        64, '[{"id":1,"rtt":1,"rtt":2.5,"via":"\'x","hops":[{"ip":"a"}],"gone":null},7]'
    )
    job.send([record, record, make_upload(70, seconds=90 * 86400)]).catch_up()
    landed_df = job.send([record, make_upload(65)]).catch_up()
    assert to_sorted_tuples(landed_df.select("log_offset")) == [(64,), (65,), (70,)]
    other_fields = landed_df.filter("log_offset = 64").first().other_fields
    assert other_fields == {
        "rtt": "2.5",
        "via": "'x",
        "hops": '[{"ip":"a"}]',
        "gone": None,
    }
    assert all("received_day=2024-" in path for path in landed_df.inputFiles())
    assert to_sorted_tuples(
        job.tables.table("quarantine").read().select("item", "payload")
    ) == [(1, record["payload"])]


def test_rule_sync_loop_keeps_previous_version_and_continues_after_failure(
    spark, tmp_path
):
    store = VersionedTable(spark, str(tmp_path))
    stop_event = threading.Event()
    observed_versions = []
    valid_df = frame(spark, "alarm_templates", [PING_TEMPLATE])
    scans = [
        valid_df,
        valid_df.withColumn("id", raise_error("database gone").cast("string")),
        valid_df.replace("a", "b"),
    ]

    def next_scan():
        observed_versions.append(store.latest_version())
        if len(scans) == 1:
            stop_event.set()
        return scans.pop(0)

    rule_store.run_rule_sync_loop(store, next_scan, stop_event, interval_seconds=0)
    assert observed_versions == [None, 1, 1]
    assert to_sorted_tuples(store.read().select("rule_id", "rule_version")) == [
        ("a", 1),
        ("b", 2),
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=1",
        "version=2",
    ]


def test_out_of_order_rows_are_quarantined_but_replayed_batch_is_not(spark, tmp_path):
    make_task_alarm = partial(alarm, task_id="one")
    job = Deployment(spark, tmp_path, alarm_feed.moving_score).send(
        map(make_task_alarm, (5, 6))
    )
    with job.build().running("0 seconds") as (query,), crashing_after_each_write():
        job.send(map(make_task_alarm, (1, 7)))
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            query.awaitTermination()
    assert to_sorted_tuples(
        job.send([make_task_alarm(8)]).catch_up().select("seq", "sample_count")
    ) == [(5, 1), (6, 2), (7, 3), (8, 4)]
    assert to_sorted_tuples(job.tables.table("out_of_order").read().select("seq")) == [
        (1,)
    ]


@pytest.mark.parametrize("definition", [alarm_feed.late_upsert, monitoring.task_status])
def test_each_backlog_batch_is_upserted(spark, tmp_path, awkward_dir, definition):
    table = drain_backlog(
        StreamJob(spark, str(tmp_path)), awkward_dir, definition, batches=3
    )
    assert table.folder.numbers("changes") == [0, 1, 2]


def test_custom_rules_are_reloaded_and_failures_reported_while_job_runs(
    spark, tmp_path
):
    jitter_rule = {
        "rule_id": "high",
        "condition_sql": "jitter > 1",
        "detail_sql": "'old'",
    }
    failing_rule = {
        "rule_id": "bad",
        "condition_sql": "regexp_extract(id, 'x') <> ''",
        "detail_sql": "id",
    }
    job = Deployment(spark, tmp_path, rule_store.custom_rule_alarms)
    with job.build().running("0 seconds") as (query,):
        versions = [
            [jitter_rule, jitter_rule | {"rule_id": "too"}],
            [jitter_rule | {"detail_sql": "id"}, failing_rule],
            [],
        ]
        for seq, job.lookup in enumerate(versions):
            job.send([message(seq, id="x", alarm_info_detail="own")])
            query.processAllAvailable()
    actual = to_sorted_tuples(
        job.output.read().select("seq", "rule_id", "alarm_info_detail")
    )
    assert actual == [
        (0, "high", "old"),
        (0, "too", "old"),
        (1, "high", "x"),
        (2, None, "own"),
    ]
    assert to_sorted_tuples(
        job.tables.table("unusable_rules").read().select("rule_id")
    ) == [("bad",)]


def test_per_alarm_policies_persist_across_restarts_and_late_alarms_only_update_open_groups(
    spark, tmp_path
):
    job = Deployment(
        spark, tmp_path, alarm_feed.own_policy_escalation, allowed_delay_ms=0
    )
    policy = {"window_size": 20, "threshold": 2}
    assert (
        job.send([alarm(1, 1000, **policy), alarm(2, 9000, **policy), alarm(3, None)])
        .catch_up()
        .isEmpty()
    )
    closed_df = job.send(
        [alarm(4, 2000, **policy), alarm(5, 500), alarm(6, 300_000, alarm_id="b")]
    ).catch_up()
    expected = [
        ("timer", "a", 1, 1000, 21_000, 3, 2, []),
        ("window", "a", 1, 0, 300_000, 4, 2, ["4", "5"]),
    ]
    assert (
        to_sorted_tuples(closed_df)
        == expected
        == to_sorted_tuples(job.send([alarm(7, 3000, threshold=1)]).finish())
    )
    assert to_sorted_tuples(
        job.tables.table("rejected").read().select("seq", "faults")
    ) == [(3, ["no_time"])]


def test_retention_deletes_own_superseded_files_and_only_lists_those_of_other_writers(
    spark, tmp_path
):
    table = RetainedAlarms(spark, str(tmp_path))
    for batch in range(2):
        rows = [
            alarm(10 * batch + day, received_at=at(86400 * day), score=float(batch))
            for day in range(4)
        ]
        table.add(frame(spark, "alarm_feed", rows), batch)
    table.retain(keep_days=2)
    stored_rows = to_sorted_tuples(table.read())
    tier_stats = [
        (tier, count, max_score) for tier, *_, count, max_score, _ in stored_rows
    ]
    assert (
        tier_stats == [("alarm", 1, 0), ("alarm", 1, 1)] * 2 + [("summary", 2, 1)] * 2
    )
    partitions = sorted(
        path.parent.name for path in tmp_path.glob("*/*/received_day=*/*.parquet")
    )
    assert (
        partitions == ["received_day=2024-05-08", "received_day=2024-05-09"]
        and not table.superseded()
    )
    other_writer = RetainedAlarms(spark, str(tmp_path))
    other_writer.add(frame(spark, "alarm_feed", rows), 1)
    other_writer.retain(keep_days=2)
    assert (
        to_sorted_tuples(other_writer.read()) == stored_rows
        and len(other_writer.superseded()) == 2
    )
