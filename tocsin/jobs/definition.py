"""Streaming job definitions, which declare a job's inputs so that any launcher can supply them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tocsin.session import new_workspace
from tocsin.sinks.delivery import Sink
from tocsin.sinks.retention import RetainedAlarms
from tocsin.sinks.tables import UpsertTable, VersionedTable
from tocsin.sources.streams import stream_folder, stream_in_batches
from tocsin.sources.tables import read_table, table_path
from tocsin.streaming.job import StreamJob

Output = Sink | UpsertTable | VersionedTable | RetainedAlarms
JobBuilder = Callable[..., Output]

_FILES_PER_BATCH = 4096


@dataclass(frozen=True)
class JobDefinition:
    """A streaming job's builder function and input tables.

    ``build`` takes the job, a stream of the ``streams`` table and, if ``looks_up`` is set, a loader for that lookup
    table. It may also take a loader for ``history``, the lookup's change log, in which case each row is joined to
    the lookup as of its arrival time. An ``ordered`` job sorts its backlog and requires later input to be in order.
    """

    build: JobBuilder
    streams: str
    looks_up: str | None
    history: str | None
    ordered: bool


def stream_job(
    streams: str,
    looks_up: str | None = None,
    history: str | None = None,
    ordered: bool = False,
) -> Callable[[JobBuilder], JobDefinition]:
    """Return a decorator that wraps a builder function in a ``JobDefinition``."""
    return partial(
        JobDefinition,
        streams=streams,
        looks_up=looks_up,
        history=history,
        ordered=ordered,
    )


def drain_backlog(
    job: StreamJob, data_dir: str, definition: JobDefinition, batches: int | None = None
) -> Output:
    """Stream an entire stored table through a job, with no late data, and return the job's output.

    The table is read in roughly ``batches`` micro-batches if given, otherwise ``_FILES_PER_BATCH`` files at a time.
    """
    path = table_path(data_dir, definition.streams)
    if batches:
        source = stream_in_batches(job.spark, path, definition.streams, batches)
    else:
        source = stream_folder(job.spark, path, definition.streams, _FILES_PER_BATCH)
    lookup_tables = filter(None, (definition.looks_up, definition.history))
    output = definition.build(
        job,
        source,
        *[partial(read_table, job.spark, data_dir, table) for table in lookup_tables],
    )
    job.finish()
    return output


def run_backlog(
    spark: SparkSession,
    data_dir: str,
    definition: JobDefinition,
    batches: int | None = None,
) -> DataFrame:
    """Run a job over a data folder in a new workspace and return its main output as a DataFrame."""
    job = StreamJob(spark, new_workspace(spark, definition.build.__name__))
    return drain_backlog(job, data_dir, definition, batches).read()
