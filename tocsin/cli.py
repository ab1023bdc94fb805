"""Command line: run a ready-made query, a streaming job, the rule sync or the retention of an alarm table."""

from __future__ import annotations

import argparse
import inspect
import logging
import threading
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tocsin.jobs import alarm_feed, escalation, monitoring, rule_store, uploads
from tocsin.jobs.definition import JobDefinition
from tocsin.plans.catalog import all_queries
from tocsin.session import build_session
from tocsin.sinks.retention import RetainedAlarms
from tocsin.sinks.tables import VersionedTable
from tocsin.sources.rule_folder import read_rule_folder
from tocsin.sources.streams import stream_folder, stream_topic
from tocsin.sources.tables import Loader, read_database, read_parquet
from tocsin.streaming.job import StreamJob

_RETAINED_RULE_VERSIONS = 360

JOBS = {
    name: definition
    for module in (uploads, escalation, alarm_feed, monitoring, rule_store)
    for name, definition in vars(module).items()
    if isinstance(definition, JobDefinition)
}


def open_source(
    spark: SparkSession, address: str, table: str, batch_limit: int | None
) -> DataFrame:
    """Return a streaming DataFrame for a ``topic:NAME`` address or a Parquet path."""
    if address.startswith("topic:"):
        return stream_topic(spark, address.removeprefix("topic:"), table, batch_limit)
    return stream_folder(spark, address, table, batch_limit)


def open_lookup(spark: SparkSession, address: str, table: str) -> Loader:
    """Return a loader for a ``jdbc:`` URL, a folder of rule files, a synced rule store or Parquet files."""
    if address.startswith("jdbc:"):
        return partial(read_database, spark, address, table)
    if table == "rule_files" and not address.rstrip("/").endswith(".parquet"):
        return partial(read_rule_folder, spark, address)
    store = VersionedTable(spark, address)
    return lambda: (
        read_parquet(spark, address, table)
        if store.latest_version() is None
        else store.read()
    )


def _get_user_options(
    args: argparse.Namespace, function: object, *names: str
) -> dict[str, object]:
    """Return the options set by the user, exiting if ``function`` does not accept one of them."""
    options = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    for name in options.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(f"{args.name} takes no --{name.replace('_', '-')}")
    return options


def _list_queries_and_jobs() -> None:
    for title, functions in {
        "queries": all_queries(),
        "jobs": {name: job.build for name, job in JOBS.items()},
    }.items():
        print(f"{title}:")
        for name, function in functions.items():
            print(f"  {name:30}{inspect.getdoc(function).splitlines()[0]}")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    result = query(
        spark,
        args.data,
        **_get_user_options(args, query, "output_dir", "sink", "label"),
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    definition = JOBS[args.name]
    if bool(args.lookup) != bool(definition.looks_up):
        raise SystemExit(
            f"{args.name} needs {definition.looks_up or 'nothing'} as --lookup"
        )
    if args.history and not definition.history:
        raise SystemExit(f"{args.name} takes no --history")
    job = StreamJob(spark, args.job_dir, args.sink)
    source = open_source(spark, args.source, definition.streams, args.batch_limit)
    lookups = ((args.lookup, definition.looks_up), (args.history, definition.history))
    loaders = [
        open_lookup(spark, address, table) for address, table in lookups if address
    ]
    output = definition.build(
        job,
        source,
        *loaders,
        **_get_user_options(args, definition.build, "allowed_delay_ms", "keep_days"),
    )
    if args.sink and not hasattr(output, "append"):
        raise SystemExit(
            f"{args.name} revises its table in --job-dir and takes no --sink"
        )
    {
        "follow": partial(job.follow, args.interval),
        "catch-up": job.catch_up,
        "finish": job.finish,
    }[args.mode]()


def _sync_rules(spark: SparkSession, args: argparse.Namespace) -> None:
    store = VersionedTable(spark, args.store, keep=_RETAINED_RULE_VERSIONS)
    load_templates = open_lookup(spark, args.templates, "alarm_templates")
    initial_rules = (
        read_parquet(spark, args.initial_rules, "stored_rules")
        if args.initial_rules
        else None
    )
    if args.every is None:
        rule_store.sync_rules(store, load_templates(), initial_rules)
    else:
        rule_store.run_rule_sync_loop(
            store, load_templates, threading.Event(), initial_rules, args.every
        )


def _retain_alarms(spark: SparkSession, args: argparse.Namespace) -> None:
    table = RetainedAlarms(spark, args.table)
    table.retain(args.keep_days)
    for path in table.superseded():
        print(path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tocsin", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the queries and streaming jobs")

    query = subparsers.add_parser(
        "query", help="run a ready-made query over a data folder"
    )
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    query.add_argument(
        "--result",
        help="new folder for the result; without it the first rows are shown",
    )
    query.add_argument(
        "--output-dir", help="folder for the tables that the query stores"
    )
    query.add_argument(
        "--sink",
        help="where render_alarm_lines delivers: console, topic:NAME or a path",
    )
    query.add_argument(
        "--label", help="text that render_alarm_lines puts in front of each line"
    )
    query.set_defaults(run=_run_query)

    stream = subparsers.add_parser("stream", help="run a streaming job")
    stream.add_argument("name", choices=JOBS, metavar="NAME")
    stream.add_argument(
        "--source",
        required=True,
        help="topic:NAME, or a folder that receives Parquet files",
    )
    stream.add_argument(
        "--lookup",
        help="the job's rules, templates or tasks: a rule folder, Parquet or a jdbc: URL",
    )
    stream.add_argument(
        "--history",
        help="Parquet with the lookup's dated changes: rule edits or template scans",
    )
    stream.add_argument(
        "--job-dir",
        required=True,
        help="shared folder for checkpoints and tables; reuse it to resume",
    )
    stream.add_argument(
        "--sink",
        help="console[:LABEL], topic:NAME or a path; by default a table in --job-dir",
    )
    stream.add_argument(
        "--mode",
        choices=("follow", "catch-up", "finish"),
        default="follow",
        help="keep running; stop after the present input; or treat that input as the last and close all windows",
    )
    stream.add_argument(
        "--interval", default="10 seconds", help="time between batches when following"
    )
    stream.add_argument(
        "--batch-limit", type=int, help="most files, or topic records, per batch"
    )
    stream.add_argument(
        "--allowed-delay-ms",
        type=int,
        help="how long windows and timers wait for late alarms",
    )
    stream.add_argument(
        "--keep-days", type=int, help="how many days alarm_retention keeps whole"
    )
    stream.set_defaults(run=_run_stream)

    retain = subparsers.add_parser(
        "retain-alarms",
        help="summarize old days, and print the folders no longer needed",
    )
    retain.add_argument(
        "--table",
        required=True,
        help="the alarm_table of a stopped alarm_retention job",
    )
    retain.add_argument(
        "--keep-days", type=int, default=3, help="how many days to keep whole"
    )
    retain.set_defaults(run=_retain_alarms)

    sync = subparsers.add_parser(
        "sync-rules", help="merge the template table into the rule store"
    )
    sync.add_argument("--templates", required=True, help="Parquet files or a jdbc: URL")
    sync.add_argument(
        "--store", required=True, help="folder of the versioned rule store"
    )
    sync.add_argument(
        "--initial-rules", help="Parquet files that a new store starts from"
    )
    sync.add_argument(
        "--every",
        nargs="?",
        type=float,
        const=rule_store.SYNC_INTERVAL_SECONDS,
        metavar="SECONDS",
        help="repeat until interrupted, by default every %(const)s seconds",
    )
    sync.set_defaults(run=_sync_rules)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tocsin").setLevel(logging.INFO)
    if args.command == "list":
        _list_queries_and_jobs()
    else:
        args.run(
            build_session(
                args.master, dict(setting.split("=", 1) for setting in args.conf)
            ),
            args,
        )
