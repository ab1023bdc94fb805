"""Tests for table storage, connectors and query side outputs."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.deployment import PING_TEMPLATE, alarm, message
from tests.support import at, frame, physical_plan, to_sorted_tuples, write_tables
from tocsin.folders import Folder
from tocsin.operators.lookups import join_lookup
from tocsin.plans.alarms.queries import backfill_alarm_table, route_by_strategy
from tocsin.plans.ingest.queries import validate_messages
from tocsin.plans.notifications.queries import notification_evidence, policy_escalation
from tocsin.plans.windows.queries import policy_windows
from tocsin.session import (
    BROADCAST_LIMIT_SETTING,
    materialize,
    overridden,
    shared_folder,
)
from tocsin.sinks.delivery import to_records
from tocsin.sinks.tables import AppendTable, UpsertTable, VersionedTable
from tocsin.sources.streams import broker_options, decode_records
from tocsin.sources.tables import conform_to_schema, jdbc_options


def stored(spark, base_dir, name):
    return VersionedTable(spark, f"{base_dir}/{name}").read()


def test_append_skips_replayed_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for row_count, batch_id in ((1, 0), (5, 0), (2, 1), (1, None)):
        table.append(spark.range(row_count), batch_id)
    assert table.read().count() == 4


def test_publish_does_not_overwrite_existing_folder(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("taken", spark.range(1).write)
    with pytest.raises(FileExistsError):
        folder.publish("taken", spark.range(9).write)
    assert [path.name for path in tmp_path.iterdir()] == ["taken"]
    assert spark.read.parquet(f"{tmp_path}/taken").count() == 1


def test_writer_expires_only_its_own_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).publish(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), keep=2)
    for row_count in (2, 3, 4):
        table.publish(spark.range(row_count))
    assert table.folder.numbers("version") == [1, 3, 4]
    assert (table.read().count(), table.before(4).count(), table.before(1)) == (
        4,
        3,
        None,
    )


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table, expected = UpsertTable(spark, str(tmp_path), ["key"], compact_every=2), {}
    for batch_id in range(9):
        key, deleted = min(batch_id, batch_id % 3 + 1), batch_id in (4, 8)
        table.upsert(
            spark.sql(
                f"SELECT {key} AS key, {batch_id} AS value, {deleted} AS deleted"
            ),
            batch_id,
        )
        expected = {
            k: v
            for k, v in (expected | {key: batch_id}).items()
            if k != key or not deleted
        }
        assert dict(table.read().select("key", "value").collect()) == expected
    table.upsert(spark.sql("SELECT 0 AS key, -1 AS value, false AS deleted"), 8)
    assert to_sorted_tuples(table.before(9, keys_of=spark.sql("SELECT 0 AS key"))) == [
        (0, 0, False)
    ]
    assert len(list(tmp_path.iterdir())) == 6


def test_large_lookup_join_avoids_broadcast_and_distributes_skewed_key(spark):
    df = spark.range(6000, numPartitions=8).selectExpr("if(id % 2 = 0, 0, id) AS key")
    lookup = spark.range(3000).selectExpr("id AS key", "id + 1 AS found")
    settings = {
        BROADCAST_LIMIT_SETTING: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden(spark, settings | {"spark.sql.adaptive.enabled": "false"}):
        joined = join_lookup(df, lookup, ["key"])
        assert "Broadcast" not in physical_plan(joined)
        assert to_sorted_tuples(joined) == to_sorted_tuples(
            df.join(lookup, "key", "left")
        )
        assert (
            len(
                {
                    part
                    for key, part in joined.select(
                        "key", spark_partition_id()
                    ).collect()
                    if key == 0
                }
            )
            > 1
        )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": tmp_path}):
            assert all(
                str(tmp_path) in path
                for path in materialize(spark.range(3)).inputFiles()
            )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_connectors_read_credentials_from_session_config(spark):
    # Dummy addresses and credentials, used only in this test.
    settings = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.username": "probe",
        "kafka.password": 'a"b',
    }
    settings |= {
        "kafka.security.protocol": "SASL_SSL",
        "jdbc.user": "reader",
        "jdbc.dbtable": "templates",
    }
    with overridden(
        spark, {f"spark.tocsin.{name}": value for name, value in settings.items()}
    ):
        broker = broker_options(spark)
        database = jdbc_options(spark, "jdbc:example", "alarm_templates")
    assert broker.pop("kafka.sasl.jaas.config").endswith(
        'ScramLoginModule required username="probe" password="a\\"b";'
    )
    assert broker == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "SCRAM-SHA-256",
    }
    assert database == {"url": "jdbc:example", "dbtable": "templates", "user": "reader"}
    with pytest.raises(ValueError, match="bootstrap.servers"):
        broker_options(spark)


def test_kafka_records_and_jdbc_rows_conform_to_declared_schema(spark):
    kafka_df = spark.createDataFrame(
        [(b"[]", 3, 70, at(1))],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert to_sorted_tuples(decode_records(kafka_df, "upload_batches")) == [
        (70, 3, at(1), "[]")
    ]
    alarms = frame(
        spark,
        "alarm_feed",
        [alarm(1, None, received_at=at(0.000001), score=float("inf"))],
    )
    assert to_sorted_tuples(
        decode_records(to_records(alarms), "alarm_feed")
    ) == to_sorted_tuples(alarms)
    jdbc_df = spark.sql(
        "SELECT 0Y AS delete_flag, 7 AS id, 'DNS' AS task_type_name, 'x' AS remark"
    )
    assert to_sorted_tuples(conform_to_schema(jdbc_df, "alarm_templates")) == [
        ("7", "DNS", 0)
    ]


def test_validation_quarantines_invalid_messages_and_rejects_schema_mismatch(
    spark, tmp_path
):
    rows = [message(1), message(2, id="x", jitter=None)]
    data_dir = write_tables(
        tmp_path, probe_messages=rows, alarm_templates=[PING_TEMPLATE]
    )
    assert to_sorted_tuples(validate_messages(spark, data_dir, data_dir)) == [
        (2, "x", "a", ["bad_id", "no_metric"])
    ]
    combined = stored(spark, tmp_path, "clean").unionByName(
        stored(spark, tmp_path, "quarantine").drop("faults")
    )
    assert to_sorted_tuples(combined) == to_sorted_tuples(
        frame(spark, "probe_messages", rows)
    )
    combined.drop("id").withColumn("seq", lit("1")).write.parquet(
        f"{tmp_path}/other/probe_messages.parquet"
    )
    with pytest.raises(
        ValueError,
        match="seq must be bigint but is string; id must be string but is missing",
    ):
        validate_messages(spark, f"{tmp_path}/other")


def test_routing_rerun_replaces_branch_partitions(spark, tmp_path):
    route_by_strategy(
        spark,
        write_tables(tmp_path, alarm_feed=[alarm(1), alarm(2, strategy="count")]),
        str(tmp_path),
    )
    data_dir = write_tables(tmp_path, alarm_feed=[alarm(1), alarm(3, strategy="TIME")])
    assert to_sorted_tuples(
        route_by_strategy(spark, data_dir, data_dir).select("seq", "branch")
    ) == [(1, "time"), (3, "unknown")]
    time_partition = spark.read.parquet(f"{tmp_path}/branches/version=2/branch=time")
    assert to_sorted_tuples(time_partition) == to_sorted_tuples(
        frame(spark, "alarm_feed", [alarm(1)])
    )


def test_backfill_is_idempotent(spark, tmp_path):
    old = [
        PING_TEMPLATE | {"id": name, "scanned_at": at(0)}
        for name in ("retracted", "unchanged", "updated")
    ]
    new = [PING_TEMPLATE | {"id": name} for name in ("inserted", "unchanged")]
    new.append({"id": "updated", "task_type_name": "DNS", "delete_flag": 0})
    names = ("inserted", "retracted", "unchanged", "updated")
    rows = [
        message(seq, alarm_id=name, time_cost=3.0) for seq, name in enumerate(names)
    ]
    data_dir = write_tables(
        tmp_path, probe_messages=rows, template_scans=old, alarm_templates=new
    )
    first_run = to_sorted_tuples(backfill_alarm_table(spark, data_dir, data_dir))
    assert [row[2] for row in first_run] == list(names)
    assert (
        to_sorted_tuples(backfill_alarm_table(spark, data_dir, data_dir)) == first_run
    )


def test_invalid_policies_are_reported(spark, tmp_path):
    base_policy = {
        "strategy": "time",
        "size_s": 5,
        "slide_s": 3,
        "offset_s": 0,
        "threshold": 3,
    }
    overrides = {
        "fine": {},
        "shifted": {"offset_s": -3},
        "manual": {"strategy": None},
        "eager": {"threshold": 0},
    }
    policies = [
        base_policy | {"alarm_id": name} | override
        for name, override in overrides.items()
    ]
    data_dir = write_tables(tmp_path, alarm_policies=policies, alarm_feed=[alarm(1)])
    policy_windows(spark, data_dir, data_dir)
    policy_escalation(spark, data_dir, data_dir)
    assert to_sorted_tuples(
        stored(spark, tmp_path, "invalid_policies").select("alarm_id")
    ) == [("shifted",)]
    assert dict(to_sorted_tuples(stored(spark, tmp_path, "policy_findings"))) == {
        "a": "no_policy",
        "eager": "threshold_not_positive",
        "manual": "unknown_strategy",
        "shifted": "offset_reaches_slide",
    }


def test_notifications_reference_their_evidence(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, alarm_feed=[*map(alarm, (1, 2, 3, 4)), alarm(5, 300_000)]
    )
    assert notification_evidence(spark, data_dir, data_dir).count() == 4
    assert to_sorted_tuples(stored(spark, tmp_path, "notifications")) == [
        ("a", 0, 4, 3, ["2", "3", "4"])
    ]
