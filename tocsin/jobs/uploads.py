"""Jobs that consume the upload topic. Malformed payloads and invalid rule files are skipped without failing the job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tocsin.functions.values import utc_date
from tocsin.jobs.definition import stream_job
from tocsin.operators.matching import all_matches
from tocsin.operators.rule_files import threshold_rules
from tocsin.operators.rules import get_latest_rule, superseding_rule_versions
from tocsin.operators.uploads import (
    for_storage,
    parse_batch,
    parse_payloads,
    rejected_uploads,
    unnest_messages,
)
from tocsin.session import cached
from tocsin.sinks.delivery import Sink
from tocsin.sources.tables import Loader
from tocsin.streaming.job import Stage, StreamJob
from tocsin.streaming.offsets import OffsetLedger

_ALARM_COLUMNS = (
    "shard",
    "log_offset",
    "item",
    "rule_id AS file_name",
    "id",
    "task_type_name",
    "alarm_id",
    "test_time",
    "alarm_info_detail",
)


def _match_uploads(
    job: StreamJob,
    uploads: DataFrame,
    rule_files: Loader,
    select_rules: Callable[[DataFrame], DataFrame],
) -> Sink:
    alarms = job.output("alarms")
    ledger = OffsetLedger(job)

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        messages = unnest_messages(parse_payloads(ledger.admit(batch, batch_id)))
        with cached(threshold_rules(rule_files())) as rules:
            alarms.append(
                all_matches(messages, select_rules(rules)).selectExpr(*_ALARM_COLUMNS),
                batch_id,
            )

    job.add(Stage("match", uploads, match_batch))
    return alarms


@stream_job("upload_batches", looks_up="rule_files")
def latest_rule_alarms(job: StreamJob, uploads: DataFrame, rule_files: Loader) -> Sink:
    """Match each uploaded message against the latest threshold file in the directory."""
    return _match_uploads(
        job, uploads, rule_files, lambda rules: get_latest_rule(rules, "modified_at")
    )


@stream_job("upload_batches", looks_up="rule_files")
def keyed_rule_alarms(job: StreamJob, uploads: DataFrame, rule_files: Loader) -> Sink:
    """Match each uploaded message against the latest threshold file as of the message's arrival time."""
    return _match_uploads(
        job,
        uploads,
        rule_files,
        lambda rules: superseding_rule_versions(rules, "modified_at"),
    )


@stream_job("upload_batches", looks_up="rule_files")
def all_rules_alarms(job: StreamJob, uploads: DataFrame, rule_files: Loader) -> Sink:
    """Match each uploaded message against every threshold file and write all matches."""
    return _match_uploads(job, uploads, rule_files, lambda rules: rules)


@stream_job("upload_batches")
def land_uploads(job: StreamJob, uploads: DataFrame) -> Sink:
    """Write uploaded messages as typed rows partitioned by day, and quarantine rejected uploads."""
    messages = job.output("messages", ["received_day"])
    quarantine = job.table("quarantine")
    ledger = OffsetLedger(job)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(parse_batch(ledger.admit(batch, batch_id))) as parsed:
            typed_messages = for_storage(unnest_messages(parsed))
            messages.append(
                typed_messages.withColumn("received_day", utc_date("received_at")),
                batch_id,
            )
            quarantine.append(rejected_uploads(parsed), batch_id)

    job.add(Stage("land", uploads, write_batch))
    return messages
