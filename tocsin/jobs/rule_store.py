"""Jobs that sync the rule store, and jobs that match messages against changing rules."""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tocsin.jobs.definition import stream_job
from tocsin.operators.alarms import generate_alarms
from tocsin.operators.custom_rules import (
    CustomRule,
    match_every_rule,
    validate_rules,
    write_skipping_faulty_rules,
)
from tocsin.operators.rules import (
    id_scoped_rule,
    is_active,
    merge_template_scan,
    template_versions,
)
from tocsin.sinks.delivery import Sink
from tocsin.sinks.tables import UpsertTable, VersionedTable
from tocsin.sources.schemas import SCHEMAS
from tocsin.sources.tables import Loader
from tocsin.streaming.faults import FaultReport
from tocsin.streaming.job import Stage, StreamJob

SYNC_INTERVAL_SECONDS = 10

_log = logging.getLogger(__name__)


def sync_rules(
    store: VersionedTable, templates: DataFrame, initial_rules: DataFrame | None = None
) -> None:
    """Merge a full template scan into the store and publish the result atomically as a new version.

    If the store has no version yet, start from ``initial_rules``, or from an empty table if none are given.
    """
    if store.latest_version() is not None:
        current_rules = store.read()
    elif initial_rules is not None:
        current_rules = initial_rules
    else:
        current_rules = templates.sparkSession.createDataFrame(
            [], SCHEMAS["stored_rules"]
        )
    store.publish(merge_template_scan(current_rules, templates))


def run_rule_sync_loop(
    store: VersionedTable,
    templates: Loader,
    stop: threading.Event,
    initial_rules: DataFrame | None = None,
    interval_seconds: float = SYNC_INTERVAL_SECONDS,
) -> None:
    """Sync the rules periodically until ``stop`` is set. If a sync fails, the previous version stays active."""
    while not stop.is_set():
        try:
            sync_rules(store, templates(), initial_rules)
        except Exception:
            _log.exception(
                "rule sync failed; trying again in %s seconds", interval_seconds
            )
        stop.wait(interval_seconds)


@stream_job("template_scans")
def rule_sync(job: StreamJob, scans: DataFrame) -> UpsertTable:
    """Upsert rules into the rule store from template scans that may arrive out of order."""
    store = job.keyed_table("rules", ["rule_id"])
    # Deleted templates stay in the aggregation state as tombstones, so an older scan cannot restore their rules.
    latest_scans = scans.groupBy("id").agg(
        F.max(struct("scanned_at", "task_type_name", "delete_flag")).alias("scan")
    )
    changes = latest_scans.select("id", "scan.*").select(
        *id_scoped_rule(),
        col("scanned_at").alias("last_scanned_at"),
        (~is_active()).alias("deleted"),
    )
    job.add(Stage("sync", changes, store.upsert, output_mode="update"))
    return store


@stream_job("probe_messages", looks_up="template_scans")
def rule_refresh(job: StreamJob, messages: DataFrame, scans: Loader) -> Sink:
    """Match each message against the latest scanned template version as of the message's arrival time."""
    alarms = job.output("alarms")
    columns = (
        "seq",
        "alarm_id",
        "if(is_hit, metric, NULL) AS metric",
        "if(is_hit, valid_from, NULL) AS scanned_at",
        "alarm_info_detail",
    )

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        alarms.append(
            generate_alarms(batch, template_versions(scans(), batch)).selectExpr(
                *columns
            ),
            batch_id,
        )

    job.add(Stage("match", messages.drop("task_type_name", "test_time"), match_batch))
    return alarms


@stream_job("probe_messages", looks_up="custom_rules")
def custom_rule_alarms(job: StreamJob, messages: DataFrame, rules: Loader) -> Sink:
    """Write all matches of user-defined SQL rules, reloaded per batch. Report faulty rules in ``unusable_rules``."""
    matches = job.output("matches")
    fault_report = FaultReport(job, "unusable_rules", "rule_id")
    columns = ("seq", "rule_id", "id", "alarm_id", "test_time", "alarm_info_detail")
    validated_rules: list[CustomRule] = []

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        def write_matches(active_rules: Sequence[CustomRule]) -> None:
            matches.append(
                match_every_rule(batch, active_rules).select(*columns), batch_id
            )

        validated_rules[:] = validate_rules(rules(), batch, known=validated_rules)
        fault_report.add(
            write_skipping_faulty_rules(batch, validated_rules, write_matches), batch_id
        )

    job.add(Stage("match", messages, match_batch))
    return matches
