"""An alarm table with a retention policy: expired days are rolled up into summaries and retained days are compacted.

``batches/batch_id=N`` holds appended alarms, partitioned by day. A retention run writes ``summaries/version=V`` and
then ``days/version=V``, which together supersede all earlier data. The second write is the commit point, so a run
interrupted at any stage is safe to retry.

A writer deletes only the superseded directories that it wrote itself, never those of another process. ``superseded``
lists the remaining ones for storage-level cleanup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, unix_date, when

from tocsin.folders import Folder, PublishedFolder
from tocsin.functions.values import is_finite, utc_date
from tocsin.session import create_small_table
from tocsin.sources.schemas import SCHEMAS

_ALARMS_SCHEMA = f"{SCHEMAS['alarm_feed']}, received_day date"
# version = number of batches covered * _RUNS_PER_BATCH + number of earlier runs over the same batches
_RUNS_PER_BATCH = 1_000_000


def _to_summaries(alarms: DataFrame) -> DataFrame:
    """Project each alarm onto the summary schema, with an alarm count of one."""
    return alarms.select(
        "received_day",
        "alarm_id",
        col("seq").alias("first_seq"),
        expr("1L AS alarm_count"),
        when(is_finite("score"), col("score")).alias("peak_score"),
        col("alarm_info_detail").alias("last_detail"),
        col("seq").alias("last_seq"),
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("received_day", "alarm_id").agg(
        F.min("first_seq").alias("first_seq"),
        F.sum("alarm_count").alias("alarm_count"),
        F.max("peak_score").alias("peak_score"),
        max_by("last_detail", "last_seq").alias("last_detail"),
        F.max("last_seq").alias("last_seq"),
    )


class RetainedAlarms:
    """An alarm table with retention, stored at ``path``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.folder = Folder(spark, path)
        self._batches, self._summaries, self._days = map(
            self.folder.child, ("batches", "summaries", "days")
        )
        self._written: dict[str, PublishedFolder] = {}

    def add(self, alarms: DataFrame, batch_id: int) -> None:
        """Append a batch from the alarm feed idempotently, skipping a ``batch_id`` that was already written."""
        name = f"batch_id={batch_id}"
        if (
            batch_id >= self._covered_batches()
            and not self._batches.child(name).exists()
        ):
            self._publish(
                self._batches,
                name,
                alarms.withColumn("received_day", utc_date("received_at")),
            )

    def alarms(self) -> DataFrame:
        """Return the alarms that have not been rolled up into summaries."""
        covered = self._covered_batches()
        active_partitions = {
            self._days: [
                f"version={version}" for version in self._days.numbers("version")[-1:]
            ],
            self._batches: [
                f"batch_id={number}"
                for number in self._batches.numbers("batch_id")
                if number >= covered
            ],
        }
        result = create_small_table(self._spark, [], _ALARMS_SCHEMA)
        for folder, names in active_partitions.items():
            if names:
                reader = self._spark.read.schema(_ALARMS_SCHEMA).option(
                    "basePath", folder.path
                )
                df = reader.parquet(*[f"{folder.path}/{name}" for name in names])
                result = df.select(result.columns).union(result)
        return result

    def read(self) -> DataFrame:
        """Return one row per retained alarm and one per summary, with ``tier`` set to ``alarm`` or ``summary``."""
        tiers = [_to_summaries(self.alarms()).selectExpr("'alarm' AS tier", "*")]
        tiers += [
            summaries.selectExpr("'summary' AS tier", "*")
            for summaries in self._current_summaries()
        ]
        return reduce(DataFrame.unionByName, tiers).drop("last_seq")

    def retain(self, keep_days: int) -> None:
        """Retain ``keep_days`` calendar days through the latest stored day, and roll up older days per template."""
        if keep_days < 1:
            raise ValueError(f"at least one day must be kept, not {keep_days}")
        batch_count = max(self._batches.numbers("batch_id"), default=-1) + 1
        version = max(
            batch_count * _RUNS_PER_BATCH,
            max(self._summaries.numbers("version"), default=-1) + 1,
        )
        alarms = self.alarms()
        epoch_day = unix_date("received_day")
        is_expired = (
            epoch_day <= (alarms.select(F.max(epoch_day)).first()[0] or 0) - keep_days
        )
        summaries = reduce(
            DataFrame.unionByName,
            self._current_summaries(),
            _to_summaries(alarms.filter(is_expired)),
        )
        self._publish(
            self._summaries,
            f"version={version}",
            _merge_summaries(summaries),
            by_day=False,
        )
        # Rebalancing compacts each day's small files while still splitting a skewed day across tasks.
        self._publish(
            self._days,
            f"version={version}",
            alarms.filter(~is_expired).hint("rebalance", "received_day"),
        )
        for path in self._written.keys() & self.superseded():
            self._written.pop(path).retire()

    def superseded(self) -> list[str]:
        """Return the paths of superseded directories that readers no longer need."""
        current_version = max(self._days.numbers("version"), default=-1)
        covered = self._covered_batches()
        cutoffs = [
            (folder, "version", current_version)
            for folder in (self._summaries, self._days)
        ]
        cutoffs.append((self._batches, "batch_id", covered))
        return [
            f"{folder.path}/{partition_key}={number}"
            for folder, partition_key, cutoff in cutoffs
            for number in folder.numbers(partition_key)
            if number < cutoff
        ]

    def _covered_batches(self) -> int:
        return max(self._days.numbers("version"), default=0) // _RUNS_PER_BATCH

    def _current_summaries(self) -> list[DataFrame]:
        versions = self._days.numbers("version")[-1:]
        return [
            self._spark.read.parquet(f"{self._summaries.path}/version={version}")
            for version in versions
        ]

    def _publish(
        self, folder: Folder, name: str, df: DataFrame, by_day: bool = True
    ) -> None:
        published = folder.publish(
            name,
            df.write.format("parquet").partitionBy(["received_day"] if by_day else []),
        )
        self._written[published.path] = published
