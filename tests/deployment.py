"""Test harness to run a streaming job in a temporary directory, send it input, and simulate restarts and crashes."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import arrow_table, at, frame
from tocsin.folders import Folder
from tocsin.jobs.definition import JobDefinition
from tocsin.sources.streams import stream_folder
from tocsin.streaming.job import StreamJob

PING_TEMPLATE = {"id": "a", "task_type_name": "PING", "delete_flag": 0}


def message(seq: int, test_time: int | None = 1, **changes: object) -> dict:
    """Build a message with an even task id that triggers the ``PING_TEMPLATE`` rule, received at ``at(seq)``."""
    row = {
        "seq": seq,
        "received_at": at(seq),
        "id": "2",
        "alarm_id": "a",
        "test_time": test_time,
        "jitter": 2.0,
    }
    return row | changes


def alarm(seq: int, test_time: int | None = 1, **changes: object) -> dict:
    """Build an input alarm with the default policy, using ``seq`` as its task id."""
    row = {
        "seq": seq,
        "received_at": at(seq),
        "task_id": str(seq),
        "alarm_id": "a",
        "test_time": test_time,
    }
    return (
        row
        | {
            "score": 1.0,
            "strategy": "time",
            "window_size": 5,
            "threshold": 3,
            "interval_min": 10,
        }
        | changes
    )


class Deployment:
    """Harness that rebuilds the job on every run to simulate a process restart, so only on-disk state persists."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Path,
        definition: JobDefinition,
        lookup=(),
        **options,
    ) -> None:
        self.lookup = lookup
        self.batch_limit = None
        self.output = None
        self._spark = spark
        self._folder = base_dir
        self._definition = definition
        self._options = options
        self._inbox = base_dir / "inbox"
        self._inbox.mkdir()

    def send(self, rows: Iterable[Mapping[str, object]]) -> Deployment:
        file_name = f"{len(os.listdir(self._inbox))}.parquet"
        pq.write_table(
            arrow_table(self._definition.streams, rows), self._folder / file_name
        )
        (self._folder / file_name).rename(self._inbox / file_name)
        return self

    def build(self) -> StreamJob:
        definition = self._definition
        job = StreamJob(self._spark, str(self._folder / "job"))
        source = stream_folder(
            self._spark, str(self._inbox), definition.streams, self.batch_limit
        )
        loaders = [self._load] if definition.looks_up else []
        self.output = definition.build(job, source, *loaders, **self._options)
        return job

    def catch_up(self) -> DataFrame:
        self.build().catch_up()
        return self.output.read()

    def finish(self) -> DataFrame:
        self.build().finish()
        return self.output.read()

    @property
    def tables(self) -> StreamJob:
        return StreamJob(self._spark, str(self._folder / "job"))

    def _load(self) -> DataFrame:
        return (
            self.lookup()
            if callable(self.lookup)
            else frame(self._spark, self._definition.looks_up, self.lookup)
        )


@contextmanager
def crashing_after_each_write() -> Iterator[None]:
    """Inject a failure after a folder is published but before Spark commits the batch.

    Applies to the next two writes to each table: the final batch and the end-of-input write.
    """
    original_publish = Folder.publish
    write_counts = Counter()

    def publish_and_crash(folder, *args):
        published = original_publish(folder, *args)
        write_counts[folder.path] += 1
        if write_counts[folder.path] <= 2:
            raise OSError("simulated crash")
        return published

    with mock.patch.object(Folder, "publish", publish_and_crash):
        yield
