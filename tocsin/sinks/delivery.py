"""Sinks for job output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from tocsin.sinks.tables import AppendTable
from tocsin.sources.streams import broker_options

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class Sink(Protocol):
    """Interface for writing results one batch at a time."""

    def append(self, df: DataFrame, batch_id: int | None = None) -> None: ...


def to_records(df: DataFrame) -> DataFrame:
    """Serialize each row to a ``value`` column, using the ``line`` column if present and JSON otherwise."""
    if "line" in df.columns:
        return df.select(col("line").alias("value"))
    return df.select(to_json(struct("*"), _JSON_OPTIONS).alias("value"))


@dataclass(frozen=True)
class ConsoleSink:
    """Prints every row, for inspecting low-volume streams. Replayed batches are printed again."""

    label: str | None = None

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        prefix = f"{self.label}> " if self.label else ""
        for record in to_records(df).toLocalIterator():
            print(prefix + record.value, flush=True)


@dataclass(frozen=True)
class TopicSink:
    """Writes rows to a Kafka topic with at-least-once delivery."""

    topic: str

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        options = broker_options(df.sparkSession)
        to_records(df).write.format("kafka").options(topic=self.topic, **options).save()


def open_sink(
    spark: SparkSession, address: str, partition_by: Sequence[str] = ()
) -> Sink:
    """Create a sink for ``console``, ``console:LABEL``, ``topic:NAME`` or a table path. Table writes are exactly-once."""
    scheme, _, name = address.partition(":")
    if scheme == "console":
        return ConsoleSink(name or None)
    if scheme == "topic":
        return TopicSink(name)
    return AppendTable(spark, address, partition_by)
