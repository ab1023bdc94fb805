"""Reader for the rule folder, which contains one text file per rule."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    substring_index,
    timestamp_millis,
)

from tocsin.folders import Folder
from tocsin.session import shared_folder, create_small_table


def _read_whole_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile").option("ignoreMissingFiles", True).load(paths)
    )
    return files_df.filter("length > 0").select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("modified_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def read_rule_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read every file in a folder, including hidden ones, as a row of ``file_name``, ``modified_at`` and ``body``.

    Spark's scan skips empty files, so these come from the directory listing. It also skips names that start with
    ``.`` or ``_``, so each version of such a file is copied once to the shared folder under a hashed name.
    """
    folder = Folder(spark, path)
    staging = Folder(spark, f"{shared_folder(spark)}/tocsin/rule-files")
    skipped_files = []
    for name, modified_ms, size in folder.files():
        if not size:
            skipped_files.append((name, modified_ms, None))
        elif name.startswith((".", "_")) or name.endswith("._COPYING_"):
            staged_name = hashlib.sha256(
                repr((path, name, modified_ms, size)).encode()
            ).hexdigest()
            if staging.child(staged_name).exists() or folder.child(name).copy_to(
                staging.child(staged_name)
            ):
                skipped_files.append((name, modified_ms, staged_name))
    scanned_df = _read_whole_files(spark, [path])
    if not skipped_files:
        return scanned_df
    skipped_df = create_small_table(
        spark, skipped_files, "name string, millis bigint, file_name string"
    )
    if staged_paths := [
        staging.child(staged_name).path
        for _, _, staged_name in skipped_files
        if staged_name
    ]:
        skipped_df = skipped_df.join(
            _read_whole_files(spark, staged_paths), "file_name", "left"
        )
    body = coalesce("body", lit("")) if staged_paths else lit("")
    regular_df = scanned_df.filter(
        ~col("file_name").isin([name for name, _, _ in skipped_files])
    )
    return regular_df.union(skipped_df.select("name", timestamp_millis("millis"), body))
