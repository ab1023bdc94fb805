"""Test that streaming job results are independent of micro-batch boundaries and restarts."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.deployment import Deployment, crashing_after_each_write
from tests.support import assert_matches_sql, database, limit_rows_per_task
from tocsin.jobs import alarm_feed, monitoring, rule_store, uploads
from tocsin.plans.catalog import sql_statements
from tocsin.session import MAX_BATCH_ROWS_SETTING, overridden
from tocsin.sources.tables import read_table

SQL = sql_statements()
NO_LATE_DATA_OPTIONS = {"allowed_delay_ms": 10**9}

JOBS = {
    "job_own_policy_escalation": (
        alarm_feed.own_policy_escalation,
        NO_LATE_DATA_OPTIONS,
    ),
    "job_alarm_retention": (alarm_feed.alarm_retention, {"every_batches": 2}),
    "stream_late_drop": (alarm_feed.late_drop, {}),
    "stream_moving_score": (alarm_feed.moving_score, {}),
    "stream_timer_event_time": (alarm_feed.timer_event_time, {}),
    "stream_drop_resends": (monitoring.drop_resends, {}),
    "stream_silent_tasks": (monitoring.silent_tasks, {}),
    "job_latest_rule_alarms": (uploads.latest_rule_alarms, {}),
    "job_keyed_rule_alarms": (uploads.keyed_rule_alarms, {}),
    "job_all_rules_alarms": (uploads.all_rules_alarms, {}),
    "stream_rule_sync": (rule_store.rule_sync, {}),
    "stream_rule_refresh": (rule_store.rule_refresh, {}),
    "stream_late_upsert": (alarm_feed.late_upsert, {}),
    "stream_task_status": (monitoring.task_status, {}),
}
WINDOWED_OR_ORDERED = [
    name
    for name, (job, options) in JOBS.items()
    if job.ordered or options is NO_LATE_DATA_OPTIONS
]


def deploy(spark, tmp_path, data_dir, name, defaults=False):
    """Return a job deployment and its input rows split into three uneven batches."""
    definition, options = JOBS[name]
    options = {} if defaults else options
    if definition.history:
        options = {"scans": partial(read_table, spark, data_dir, definition.history)}
    rows = pq.read_table(f"{data_dir}/{definition.streams}.parquet").to_pylist()
    if definition.ordered:
        rows.sort(key=lambda row: row["seq"])
    else:
        rows.reverse()
    lookup = (
        definition.looks_up
        and pq.read_table(f"{data_dir}/{definition.looks_up}.parquet").to_pylist()
    )
    first_end = len(rows) // 9
    second_end = len(rows) * 3 // 5
    return Deployment(spark, tmp_path, definition, lookup, **options), (
        rows[:first_end],
        rows[first_end:second_end],
        rows[second_end:],
    )


def assert_expected(result_df, name, data_dir):
    with database(data_dir) as connection:
        columns = connection.sql(SQL[name]).columns
    assert assert_matches_sql(result_df.select(*columns), SQL[name], data_dir) > 0


@pytest.mark.parametrize("name", JOBS)
def test_results_match_sql_with_restart_after_each_batch(
    spark, tmp_path, awkward_dir, name
):
    job, (first_batch, second_batch, third_batch) = deploy(
        spark, tmp_path, awkward_dir, name
    )
    job.send(first_batch).catch_up()
    with limit_rows_per_task(spark, 20):
        job.send(second_batch).catch_up()
    assert_expected(job.send(third_batch).finish(), name, awkward_dir)


def deploy_shuffled(spark, tmp_path, data_dir, name):
    """Return a deployment with the default allowed delay that reads a shuffled four-file backlog one file at a time."""
    job, batches = deploy(spark, tmp_path, data_dir, name, defaults=True)
    rows, job.batch_limit = sum(batches, []), 1
    random.Random(0).shuffle(rows)
    for file_index in range(4):
        job.send(rows[file_index::4])
    return job


@pytest.mark.parametrize("name", WINDOWED_OR_ORDERED)
def test_batch_limit_does_not_affect_results_when_streaming_shuffled_backlog(
    spark, tmp_path, awkward_dir, name
):
    job = deploy_shuffled(spark, tmp_path, awkward_dir, name)
    with overridden(spark, {MAX_BATCH_ROWS_SETTING: 300}), job.build().running(
        "0 seconds"
    ) as queries:
        for query in queries:
            query.processAllAvailable()
    assert_expected(job.finish(), name, awkward_dir)
    assert not [*tmp_path.glob("job/backlog/**/*.parquet")]


@pytest.mark.parametrize("name", ["job_own_policy_escalation", "stream_drop_resends"])
def test_recovers_from_crashes_while_processing_shuffled_backlog_in_ranges(
    spark, tmp_path, awkward_dir, name
):
    with overridden(spark, {MAX_BATCH_ROWS_SETTING: 300}):
        assert_expected(
            finish_with_retries(deploy_shuffled(spark, tmp_path, awkward_dir, name)),
            name,
            awkward_dir,
        )


@pytest.mark.parametrize(
    "name",
    [
        "job_all_rules_alarms",
        "job_alarm_retention",
        "stream_timer_event_time",
        "stream_task_status",
    ],
)
def test_output_is_exactly_once_with_crash_after_every_write(
    spark, tmp_path, awkward_dir, name
):
    job, (first_batch, second_batch, third_batch) = deploy(
        spark, tmp_path, awkward_dir, name
    )
    job.send(first_batch).catch_up()
    job.batch_limit = 1
    assert_expected(
        finish_with_retries(job.send(second_batch).send(third_batch)), name, awkward_dir
    )


def finish_with_retries(job):
    crash_count, result_df = 0, None
    with crashing_after_each_write():
        while result_df is None:
            try:
                result_df = job.finish()
            except (StreamingQueryException, OSError) as error:
                crash_count += 1
                assert "simulated crash" in str(error) and crash_count < 20
    assert crash_count >= 2
    return result_df
