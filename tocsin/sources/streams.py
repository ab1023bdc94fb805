"""Streaming sources: Parquet folders and Kafka topics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from tocsin.folders import Folder
from tocsin.session import new_workspace
from tocsin.sources.schemas import SCHEMAS
from tocsin.sources.tables import read_parquet, get_settings_by_prefix

_KAFKA_PREFIX = "spark.tocsin.kafka."
_SCRAM_LOGIN = "org.apache.kafka.common.security.scram.ScramLoginModule"


def stream_folder(
    spark: SparkSession, path: str, table: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path``, oldest first and at most ``batch_limit`` per batch."""
    # By default Spark ignores files over a week older than the newest, which could skip backfilled files.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if batch_limit:
        reader = reader.option("maxFilesPerTrigger", batch_limit)
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so match a single file with a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.parquet(path)


def stream_in_batches(
    spark: SparkSession, path: str, table: str, num_batches: int
) -> DataFrame:
    """Stream a table in about ``num_batches`` batches, repartitioning by arrival time if it has too few files."""
    df = read_parquet(spark, path, table)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        path = new_workspace(spark, table)
        df.repartitionByRange(num_batches, "received_at").write.parquet(path)
    return stream_folder(
        spark, path, table, batch_limit=max(1, math.ceil(num_files / num_batches))
    )


def broker_options(spark: SparkSession) -> dict[str, str]:
    """Return Kafka client options from the ``spark.tocsin.kafka.*`` settings.

    ``bootstrap.servers`` is required. ``username`` and ``password`` switch on SCRAM-SHA-256; any other
    setting goes to the client as it is, for example ``security.protocol=SASL_SSL``.
    """
    options = get_settings_by_prefix(spark, _KAFKA_PREFIX)
    if "bootstrap.servers" not in options:
        raise ValueError(f"set {_KAFKA_PREFIX}bootstrap.servers to use a topic")
    if "username" in options:
        username, password = (
            _quote(options.pop(name, "")) for name in ("username", "password")
        )
        options = {
            "security.protocol": "SASL_PLAINTEXT",
            "sasl.mechanism": "SCRAM-SHA-256",
            "sasl.jaas.config": f"{_SCRAM_LOGIN} required username={username} password={password};",
            **options,
        }
    return {f"kafka.{name}": value for name, value in options.items()}


def _quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def decode_records(records_df: DataFrame, table: str) -> DataFrame:
    """Deserialize Kafka records into rows of ``table``.

    Uploads keep the raw payload with its partition and offset. Other feeds are written by our own receivers,
    one JSON row per record, so a malformed record fails the job instead of being silently dropped.
    """
    value = col("value").cast("string")
    if table == "upload_batches":
        return records_df.select(
            col("offset").alias("log_offset"),
            col("partition").cast("bigint").alias("shard"),
            col("timestamp").alias("received_at"),
            value.alias("payload"),
        )
    return records_df.select(
        inline(array(from_json(value, SCHEMAS[table], {"mode": "FAILFAST"})))
    )


def stream_topic(
    spark: SparkSession, topic: str, table: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream a topic from the earliest offsets, at most ``batch_limit`` records per batch."""
    reader = spark.readStream.format("kafka").options(**broker_options(spark))
    if batch_limit:
        reader = reader.option("maxOffsetsPerTrigger", batch_limit)
    return decode_records(
        reader.options(subscribe=topic, startingOffsets="earliest").load(), table
    )
