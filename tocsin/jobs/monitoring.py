"""Jobs that monitor the message stream: deduplication, per-task status and heartbeat timeout detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lit,
    struct,
    timestamp_micros,
    try_multiply,
    unix_micros,
)

from tocsin.functions.values import HOUR_MS, MINUTE_MS, saturating_add
from tocsin.jobs.definition import stream_job
from tocsin.operators.lookups import join_lookup
from tocsin.operators.matching import match_templates
from tocsin.operators.sequences import Sequences, last_rows
from tocsin.session import cached
from tocsin.sinks.delivery import Sink
from tocsin.sinks.tables import UpsertTable
from tocsin.sources.tables import Loader
from tocsin.streaming.carried import HighWaterMark, union_carried_rows
from tocsin.streaming.job import Stage, StreamJob
from tocsin.streaming.ordering import BatchExtent


@stream_job("probe_messages", ordered=True)
def drop_resends(job: StreamJob, messages: DataFrame, memory_ms: int = HOUR_MS) -> Sink:
    """Deduplicate messages by content within a TTL (one hour by default) that every occurrence resets.

    Dropped duplicates also reset the TTL. Spark's ``dropDuplicatesWithinWatermark`` would keep an arbitrary copy
    and measure the TTL from the first occurrence.
    """
    output = job.output("messages")
    dedup_state = job.state("recent_messages")
    dedup_keys = [
        name for name in messages.columns if name not in ("seq", "received_at")
    ]
    ttl_us = memory_ms * 1000

    def deduplicate(batch: DataFrame, batch_id: int, extent: BatchExtent) -> None:
        new_rows = batch.withColumn("tick", unix_micros("received_at"))
        # State rows have a null seq, so they sort before a duplicate with the same timestamp.
        all_rows = union_carried_rows(new_rows, dedup_state.before(batch_id))
        # State holds one row per deduplication key, so the batch alone is enough to detect skewed keys.
        sequences = Sequences.of(
            all_rows, dedup_keys, ["tick", "seq"], like=new_rows, total=extent.rows
        )
        with_gaps = sequences.look_back(
            1, lambda window: {"pause": col("tick") - lag("tick").over(window)}
        )
        with cached(with_gaps.rows) as occurrences:
            deduplicated = occurrences.filter(
                f"seq IS NOT NULL AND (pause IS NULL OR pause > {ttl_us})"
            )
            output.append(deduplicated.select(*batch.columns), batch_id)
            high_us = extent.position or 0
            unexpired = occurrences.filter(col("tick") >= high_us - ttl_us)
            dedup_state.publish(
                unexpired.groupBy(*dedup_keys).agg(F.max("tick").alias("tick")),
                batch_id,
            )

    job.add(
        Stage(
            "deduplicate",
            messages,
            deduplicate,
            order=unix_micros("received_at"),
            takes_extent=True,
        )
    )
    return output


@stream_job("probe_messages", looks_up="alarm_templates")
def task_status(job: StreamJob, messages: DataFrame, templates: Loader) -> UpsertTable:
    """Upsert one row per task with its latest measurement and running totals, regardless of arrival order."""
    statuses = job.keyed_table("statuses", ["task_id"])

    def upsert_statuses(batch: DataFrame, batch_id: int) -> None:
        updates = match_templates(batch, templates()).selectExpr(
            "id AS task_id",
            "alarm_id",
            "seq AS last_seq",
            "test_time AS last_test_ms",
            "is_alarm AS alarming",
            "1L AS message_count",
            "bigint(is_alarm) AS alarm_count",
            "if(is_alarm, test_time, NULL) AS last_alarm_ms",
        )
        existing_statuses = statuses.before(
            batch_id, keys_of=batch.selectExpr("id AS task_id")
        )
        grouped = union_carried_rows(updates, existing_statuses).groupBy("task_id")
        merged = grouped.agg(
            F.max(struct("last_test_ms", "last_seq", "alarm_id", "alarming")).alias(
                "newest"
            ),
            F.sum("message_count").alias("message_count"),
            F.sum("alarm_count").alias("alarm_count"),
            F.max("last_alarm_ms").alias("last_alarm_ms"),
        )
        statuses.upsert(
            merged.select("*", "newest.*").select(updates.columns), batch_id
        )

    source = messages.filter("id IS NOT NULL AND test_time IS NOT NULL").drop(
        "received_at", "task_type_name"
    )
    job.add(Stage("update", source, upsert_statuses))
    return statuses


def _with_deadline(heartbeats: DataFrame, tasks: DataFrame, periods: int) -> DataFrame:
    """Filter heartbeats to monitored tasks and add the next heartbeat's deadline in epoch microseconds."""
    timeout_us = try_multiply("interval_min", lit(periods * MINUTE_MS * 1000))
    monitored_tasks = tasks.filter("interval_min > 0").select(
        "task_id", timeout_us.alias("patience")
    )
    deadline = saturating_add(col("tick"), col("patience"))
    return (
        join_lookup(heartbeats, monitored_tasks, ["task_id"], "inner")
        .withColumn("deadline", deadline)
        .drop("patience")
    )


def _select_silence_events(
    heartbeats: DataFrame, last_heartbeat: Column, resumed_at_us: Column
) -> DataFrame:
    return heartbeats.select(
        "task_id",
        last_heartbeat["seq"].alias("last_seq"),
        timestamp_micros(last_heartbeat["deadline"]).alias("silent_at"),
        timestamp_micros(resumed_at_us).alias("resumed_at"),
    )


@stream_job("probe_messages", looks_up="probe_tasks", ordered=True)
def silent_tasks(
    job: StreamJob, messages: DataFrame, tasks: Loader, periods: int = 2
) -> UpsertTable:
    """Record when a task exceeds its heartbeat timeout (two reporting intervals by default) and when it resumes.

    Deadlines are checked against the latest ``received_at`` across all messages, so a timeout is recorded without
    waiting for the task to report again.
    """
    silences = job.keyed_table("silences", ["last_seq"])
    deadlines = job.keyed_table("state/deadlines", ["task_id"])
    high_water_mark = HighWaterMark(job, "clock")
    keys = ["task_id"]
    order = ["tick", "seq"]
    heartbeat = struct("seq", "deadline")

    def detect_timeouts(batch: DataFrame, batch_id: int) -> None:
        previous_high_us, high_us = high_water_mark.advance(
            batch, col("tick"), batch_id
        )
        heartbeats = union_carried_rows(
            _with_deadline(batch, tasks(), periods),
            deadlines.before(batch_id, keys_of=batch),
        )
        sequences = Sequences.of(
            heartbeats, keys, order, like=batch.filter("task_id IS NOT NULL")
        )
        with cached(
            sequences.look_back(
                1, lambda window: {"previous": lag(heartbeat).over(window)}
            ).rows
        ) as with_previous:
            deadlines.upsert(
                last_rows(with_previous.drop("previous"), keys, order, 1), batch_id
            )
            overdue = deadlines.before(batch_id + 1).filter(col("deadline") < high_us)
            if previous_high_us is not None:
                overdue = overdue.filter(col("deadline") >= previous_high_us)
            resumed = _select_silence_events(
                with_previous.filter("tick > previous.deadline"),
                col("previous"),
                col("tick"),
            )
            silences.upsert(
                resumed.union(_select_silence_events(overdue, heartbeat, lit(None))),
                batch_id,
            )

    heartbeat_stream = messages.selectExpr(
        "id AS task_id", "unix_micros(received_at) AS tick", "seq"
    )
    job.add(Stage("watch", heartbeat_stream, detect_timeouts, order=col("tick")))
    return silences
