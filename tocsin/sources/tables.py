"""Batch sources: Parquet tables and JDBC tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tocsin.folders import Folder
from tocsin.sources.rule_folder import read_rule_folder
from tocsin.sources.schemas import SCHEMAS

Loader = Callable[[], DataFrame]
"""Loads a table's current contents. Running jobs call it for every batch to pick up changes."""

_JDBC_PREFIX = "spark.tocsin.jdbc."


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``. It may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files with the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``. Rule files may also be stored as raw files in a ``rule_files`` subfolder."""
    if (
        table == "rule_files"
        and (folder := Folder(spark, data_dir).child(table)).exists()
    ):
        return read_rule_folder(spark, folder.path)
    return read_parquet(spark, table_path(data_dir, table), table)


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings that start with ``prefix``, with the prefix stripped from their keys."""
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(prefix): value
        for name, value in settings
        if name.startswith(prefix)
    }


def jdbc_options(spark: SparkSession, url: str, table: str) -> dict[str, str]:
    """Return JDBC options. ``spark.tocsin.jdbc.*`` supplies ``user``, ``password``, ``dbtable`` and so on."""
    return {"url": url, "dbtable": table, **get_settings_by_prefix(spark, _JDBC_PREFIX)}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` and cast them to their declared types."""
    schema = StructType.fromDDL(SCHEMAS[table])
    return df.select(
        *[col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )


def read_database(spark: SparkSession, url: str, table: str) -> DataFrame:
    """Read a full table over JDBC and conform it to the declared schema of ``table``."""
    return conform_to_schema(
        spark.read.format("jdbc").options(**jdbc_options(spark, url, table)).load(),
        table,
    )
