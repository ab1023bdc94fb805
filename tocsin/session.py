"""Spark session setup, library settings and shared storage for intermediate results."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tocsin.folders import PublishedFolder

BROADCAST_LIMIT_SETTING = "spark.tocsin.broadcastLimitBytes"
MIN_TASK_ROWS_SETTING = "spark.tocsin.minRowsPerTask"
MAX_TASK_ROWS_SETTING = "spark.tocsin.maxRowsPerTask"
MAX_BATCH_ROWS_SETTING = "spark.tocsin.maxRowsPerOrderedBatch"

_DEFAULTS = {
    BROADCAST_LIMIT_SETTING: 64 * 2**20,
    MIN_TASK_ROWS_SETTING: 50_000,
    MAX_TASK_ROWS_SETTING: 4_000_000,
    MAX_BATCH_ROWS_SETTING: 500_000_000,
}

_intermediates: ContextVar[list[PublishedFolder] | None] = ContextVar(
    "intermediates", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. All functions also accept an externally created session."""
    builder = SparkSession.builder.appName("tocsin")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Uploads compress well, so 1 MB of shuffle data takes seconds to parse and is worth splitting across tasks.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_int_setting(spark: SparkSession, key: str) -> int:
    """Read an integer library setting, falling back to its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the target row count per task for ``total_rows``, clamped to the configured limits."""
    target = math.ceil(total_rows / (4 * shuffle_partitions(spark)))
    return min(
        max(target, get_int_setting(spark, MIN_TASK_ROWS_SETTING)),
        get_int_setting(spark, MAX_TASK_ROWS_SETTING),
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tocsin-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory for the tables and checkpoints of one run."""
    return f"{shared_folder(spark)}/tocsin/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed once and survive executor loss."""
    path = new_workspace(rows.sparkSession, "intermediate")
    if (temp_tables := _intermediates.get()) is not None:
        temp_tables.append(PublishedFolder(rows.sparkSession, path))
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_intermediates() -> Iterator[None]:
    """Track the tables written by ``materialize`` within the context and delete them on exit."""
    token = _intermediates.set(temp_tables := [])
    try:
        yield
    finally:
        _intermediates.reset(token)
        for table in temp_tables:
            table.retire()


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few Python rows, such as findings or model parameters."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table).coalesce(1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across several writes, and unpersist on exit."""
    # Let AQE coalesce a cached shuffle; otherwise even a small batch writes one file per shuffle partition.
    with overridden(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
