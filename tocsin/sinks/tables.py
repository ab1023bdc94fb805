"""Parquet tables with atomic, idempotent writes.

Every write goes to a numbered subfolder. A streaming job uses the batch id as the number, so a batch that
is replayed after a crash is skipped if its folder already exists. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by, struct
from pyspark.sql.types import StructType

from tocsin.folders import Folder, PublishedFolder


def _force_evaluation(df: DataFrame) -> None:
    """Run a no-op write on a replayed batch, since upstream stateful operators only commit when evaluated."""
    df.write.format("noop").mode("append").save()


class AppendTable:
    """An append-only table, stored as ``batch_id=N`` partitions so that any engine can read it."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.folder = Folder(spark, path)
        self._partition_by = partition_by

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch, skipping the write if it already exists. ``batch_id`` defaults to the next id."""
        if batch_id is None:
            batch_id = max(self.folder.numbers("batch_id"), default=-1) + 1
        name = f"batch_id={batch_id}"
        if self.folder.child(name).exists():
            _force_evaluation(df)
        else:
            self.folder.publish(
                name, df.write.format("parquet").partitionBy(*self._partition_by)
            )

    def claim(self, writer_id: int, has_run: bool) -> None:
        """Reserve the table for one writer. A second writer's batches would be mistaken for replays and dropped."""
        owners = self.folder.child("_owners")
        if not owners.numbers("writer") and (
            has_run or not self.folder.numbers("batch_id")
        ):
            owners.child(f"writer={writer_id}").create()
        if owners.numbers("writer") != [writer_id]:
            raise FileExistsError(
                f"{self.folder.path} holds the output of another job; choose a new sink"
            )

    def read_batch(self, batch_id: int, schema: StructType) -> DataFrame:
        """Read a single stored batch."""
        return self.folder.spark.read.schema(schema).parquet(
            f"{self.folder.path}/batch_id={batch_id}"
        )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all batches. Pass a ``schema`` if the table may have no files yet."""
        reader = self.folder.spark.read
        return (
            (reader.schema(schema) if schema else reader)
            .parquet(self.folder.path)
            .drop("batch_id")
        )

    def stream(self, schema: str) -> DataFrame:
        """Read the table as a stream, so that one stage of a job can feed the next."""
        self.folder.create()
        reader = self.folder.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder.path)


class VersionedTable:
    """A table in which each write is a full snapshot. Readers see the latest ``version=N``.

    If ``keep`` is set, the writer retains only that many of the versions it published itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        keep: int | None = None,
    ) -> None:
        self.folder = Folder(spark, path)
        self._partition_by = partition_by
        self._keep = keep
        self._published: deque[PublishedFolder] = deque()

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest version (below ``before``, if given), or None if there is none."""
        versions = self.folder.numbers("version")
        return max(
            (version for version in versions if before is None or version < before),
            default=None,
        )

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Write a version unless it already exists. ``version`` defaults to the next number."""
        if version is None:
            version = (self.latest_version() or 0) + 1
        elif self.folder.child(f"version={version}").exists():
            return
        writer = df.write.format("parquet").partitionBy(*self._partition_by)
        self._published.append(self.folder.publish(f"version={version}", writer))
        while self._keep and len(self._published) > self._keep:
            self._published.popleft().retire()

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest version. Pass a ``schema`` if the table is partitioned and may be empty."""
        version = self.latest_version()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        reader = self.folder.spark.read
        return (reader.schema(schema) if schema else reader).parquet(
            f"{self.folder.path}/version={version}"
        )

    def before(self, version: int) -> DataFrame | None:
        """Read the latest version before ``version``, or return None if there is none."""
        previous = self.latest_version(before=version)
        return (
            None
            if previous is None
            else self.folder.spark.read.parquet(
                f"{self.folder.path}/version={previous}"
            )
        )


class UpsertTable:
    """A merge-on-read table with one current row per key.

    Each batch writes only its changed rows, as ``changes=N``, and reads select the latest row per key.
    After ``compact_every`` batches the table is compacted into ``snapshot=N``, so a read never scans
    more than that many folders. A true value in the optional ``deleted`` column is a tombstone for the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        self.folder = Folder(spark, path)
        self.keys = list(keys)
        self._compact_every = compact_every
        self._published: deque[PublishedFolder] = deque()

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it has already been written. ``df`` must have at most one row per key."""
        if any(
            self.folder.child(f"{prefix}={batch_id}").exists()
            for prefix in ("changes", "snapshot")
        ):
            _force_evaluation(df)
            return
        name = f"changes={batch_id}"
        df = df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if len(paths := self._paths(before=batch_id)) >= self._compact_every:
            name = f"snapshot={batch_id}"
            df = self._newest(df.unionByName(self._scan(paths)))
        writer = df.sortWithinPartitions(*self.keys).write.format("parquet")
        self._published.append(self.folder.publish(name, writer))
        # Folders older than two compactions are no longer needed by a replay or an active reader.
        while len(self._published) > 3 * self._compact_every:
            self._published.popleft().retire()

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        if not (paths := self._paths()):
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return self._newest(self._scan(paths), merge=len(paths) > 1).drop("batch_id")

    def before(
        self, batch_id: int, keys_of: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the table as it was before ``batch_id``, optionally filtered to the keys in ``keys_of``."""
        if not (paths := self._paths(before=batch_id)):
            return None
        df = self._scan(paths)
        if keys_of is not None:
            # Files are sorted by key, so a min/max filter on the keys enables data skipping.
            key_ranges = keys_of.select(
                *[array(F.min(key), F.max(key)) for key in self.keys]
            ).collect()[0]
            for key, (low, high) in zip(self.keys, key_ranges, strict=True):
                df = df.filter(col(key).between(low, high))
            df = df.join(keys_of.select(*self.keys).distinct(), self.keys, "left_semi")
        return self._newest(df, merge=len(paths) > 1).drop("batch_id")

    def _paths(self, before: float = float("inf")) -> list[str]:
        """Return the paths of the latest snapshot and its subsequent changes, for batch ids below ``before``."""
        snapshot_ids = [
            batch_id
            for batch_id in self.folder.numbers("snapshot")
            if batch_id < before
        ][-1:]
        base_id = snapshot_ids[0] if snapshot_ids else -1
        names = [f"snapshot={batch_id}" for batch_id in snapshot_ids]
        names += [
            f"changes={batch_id}"
            for batch_id in self.folder.numbers("changes")
            if base_id < batch_id < before
        ]
        return [f"{self.folder.path}/{name}" for name in names]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.folder.spark.read.option("recursiveFileLookup", True).parquet(
            *paths
        )

    def _newest(self, df: DataFrame, merge: bool = True) -> DataFrame:
        if merge:
            df = (
                df.groupBy(*self.keys)
                .agg(max_by(struct("*"), "batch_id").alias("row"))
                .select("row.*")
            )
        return df.filter("NOT deleted") if "deleted" in df.columns else df
