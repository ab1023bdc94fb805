"""Single-purpose streaming jobs. Each query replays a stored table through a job and returns the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tocsin.functions.values import utc_date
from tocsin.jobs import alarm_feed, monitoring, rule_store, uploads
from tocsin.jobs.definition import drain_backlog, run_backlog
from tocsin.session import new_workspace
from tocsin.streaming.job import StreamJob


def stream_land_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads into message and quarantine tables, then reconcile the stored rows per shard and day."""
    job = StreamJob(spark, new_workspace(spark, "land_uploads"))
    landing_table = drain_backlog(job, data_dir, uploads.land_uploads)
    messages = landing_table.read(
        "shard bigint, log_offset bigint, id string, received_day date"
    )
    rejects = (
        job.table("quarantine")
        .read()
        .withColumn("received_day", utc_date("received_at"))
    )
    all_records = messages.unionByName(rejects, allowMissingColumns=True)
    return all_records.groupBy("shard", "received_day").agg(
        expr("count_if(reason IS NULL) AS message_count"),
        count("reason").alias("reject_count"),
        count_distinct("id").alias("task_count"),
        F.max("log_offset").alias("last_offset"),
    )


def stream_rule_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rule store from a stream of template scans, using the latest scan of each template."""
    rules = run_backlog(spark, data_dir, rule_store.rule_sync)
    return rules.select(
        "rule_id", "metric", "bound", "detail_template", "last_scanned_at"
    )


def stream_rule_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alarms using the rule in effect when each message arrives, as rules are inserted, updated and deleted."""
    return run_backlog(spark, data_dir, rule_store.rule_refresh)


def stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire each five-minute window once, and divert late alarms whose window has already closed in event time."""
    return run_backlog(spark, data_dir, alarm_feed.late_drop)


def stream_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish five-minute notifications early and upsert them as late alarms arrive, over three batches."""
    return run_backlog(spark, data_dir, alarm_feed.late_upsert, batches=3)


def stream_moving_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each streamed alarm, compute the moving average of its task's last five scores."""
    return run_backlog(spark, data_dir, alarm_feed.moving_score)


def stream_timer_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-second timer episodes in event time, allowing a one-second delay for out-of-order alarms."""
    return run_backlog(spark, data_dir, alarm_feed.timer_event_time)


def stream_timer_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-second processing-time timers until all have expired.

    The whole table arrives at once, so only the timestamps differ between runs.
    """
    return run_backlog(spark, data_dir, alarm_feed.timer_wall_clock)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent measurements so that each failure counts only once towards an escalation."""
    deduplicated = run_backlog(spark, data_dir, monitoring.drop_resends)
    return deduplicated.select("seq", "received_at", "id", "alarm_id", "test_time")


def stream_task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current status of each task for a live dashboard, over three batches."""
    return run_backlog(spark, data_dir, monitoring.task_status, batches=3)


def stream_silent_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record tasks that stop reporting for more than twice their interval, which threshold rules cannot detect."""
    return run_backlog(spark, data_dir, monitoring.silent_tasks)
