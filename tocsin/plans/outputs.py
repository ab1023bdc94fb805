"""Output table storage for the built-in queries."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tocsin.session import new_workspace
from tocsin.sinks.tables import VersionedTable

_log = logging.getLogger(__name__)


class Outputs:
    """The output tables of one query. A rerun in the same directory publishes new versions that replace the old."""

    def __init__(self, spark: SparkSession, query: str, output_dir: str | None) -> None:
        self._spark = spark
        self.folder = output_dir or new_workspace(spark, query)

    def table(self, name: str, partition_by: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self._spark, f"{self.folder}/{name}", partition_by)

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish ``df`` as the table ``name`` and return a DataFrame that reads from that table."""
        table = self.table(name, partition_by)
        table.publish(df)
        _log.info("stored %s", table.folder.path)
        return table.read(df.schema)
