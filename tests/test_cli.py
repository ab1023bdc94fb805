"""Tests for the command-line interface."""

import pytest

from tests.deployment import PING_TEMPLATE, alarm, message
from tests.support import to_sorted_tuples, write_tables
from tocsin import cli
from tocsin.sinks.tables import VersionedTable


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that replaces ``@`` with the path of a small test data directory."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    messages = map(message, (1, 2, 3))
    write_tables(
        tmp_path,
        probe_messages=messages,
        alarm_templates=[PING_TEMPLATE],
        alarm_feed=[alarm(1)],
    )
    return lambda command: cli.main(command.replace("@", str(tmp_path)).split())


def test_list_describes_queries_and_jobs(run, capsys):
    run("list")
    assert {"threshold_sliding", "five_minute_threshold"} <= set(
        capsys.readouterr().out.split()
    )


def test_query_prints_labelled_lines_and_writes_result(spark, run, tmp_path, capsys):
    run(
        "query render_alarm_lines --data @ --sink console --label night --result @/result"
    )
    assert capsys.readouterr().out.startswith("night> AlarmMeta{")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1


def test_streaming_job_writes_to_configured_sink(spark, run, tmp_path, capsys):
    command = "stream five_minute_threshold --source @/probe_messages.parquet --lookup @/alarm_templates.parquet"
    run(
        f"{command} --job-dir @/first --sink @/sink --mode finish --allowed-delay-ms 500"
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/sink").select("alarm_id", "alarm_count")
    ) == [("a", 3)]
    run(f"{command} --job-dir @/first --sink @/sink --mode finish")
    with pytest.raises(FileExistsError, match="another job"):
        run(f"{command} --job-dir @/second --sink @/sink --mode finish")
    run(f"{command} --job-dir @/second --sink console:pager --mode finish")
    assert capsys.readouterr().out.startswith(
        'pager> {"alarm_id":"a","start_ms":0,"alarm_count":3'
    )


def test_sync_rules_populates_rule_store(spark, run, tmp_path):
    run("sync-rules --templates @/alarm_templates.parquet --store @/store")
    assert to_sorted_tuples(
        VersionedTable(spark, f"{tmp_path}/store").read().select("rule_id", "metric")
    ) == [("a", "jitter")]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("stream rolling_status --source @ --job-dir @/job", "needs alarm_templates"),
        (
            "stream late_upsert --source @/alarm_feed.parquet --job-dir @/job --sink console",
            "takes no --sink",
        ),
        ("query moving_score --data @ --label x", "takes no --label"),
    ],
)
def test_rejects_invalid_option_combinations(run, line, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(line)
