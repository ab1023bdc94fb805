"""Offset auditing and payload profiling for the upload topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    expr,
    lag,
    posexplode_outer,
    struct,
)

from tocsin.functions import json_fields
from tocsin.operators.lookups import join_lookup
from tocsin.operators.sequences import Sequences
from tocsin.session import materialize


def audit_offsets(uploads: DataFrame) -> DataFrame:
    """Count rows, distinct records, missing offsets and duplicate payloads resent at a new offset, per shard."""
    offset = col("log_offset")
    offset_counts = uploads.groupBy("shard", "log_offset").count()
    with_gaps = Sequences.of(
        offset_counts, ["shard"], ["log_offset"], like=uploads
    ).look_back(1, lambda window: {"skipped": offset - lag(offset).over(window) - 1})
    offset_stats = with_gaps.rows.groupBy("shard").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("record_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        expr("coalesce(sum(skipped), 0) AS missing_offsets"),
        expr("count_if(skipped > 0) AS gap_count"),
    )
    # Compare SHA-256 digests to shuffle 32 bytes instead of each full payload.
    digests = uploads.selectExpr(
        "shard", "log_offset", "unhex(sha2(payload, 256)) AS digest"
    ).distinct()
    retries = digests.groupBy("shard").agg(
        expr("count(digest) - count(DISTINCT digest) AS retried_records")
    )
    return offset_stats.join(retries, "shard")


def profile_json_keys(messages: DataFrame) -> DataFrame:
    """Count messages by task type, JSON key and JSON value type, with their share of the task type's messages."""
    fields = col("fields")
    task_type = json_fields.as_text(json_fields.field(fields, "task_type_name")).alias(
        "task_type_name"
    )
    with_task_type = messages.select(struct(task_type).alias("type"), fields)
    keys = with_task_type.select(
        "*", posexplode_outer(array_distinct("fields.keys")).alias("pos", "field_name")
    )
    counts = keys.groupBy(
        "type",
        "field_name",
        json_fields.json_kind(json_fields.field(fields, col("field_name"))).alias(
            "json_kind"
        ),
    ).agg(
        count("*").alias("message_count"),
        expr("count_if(pos IS NULL OR pos = 0) AS first_keys"),
    )
    # Each message has exactly one row where pos is 0 or null, so totals need no second scan of the payloads.
    counts = materialize(counts)
    totals = counts.groupBy("type").agg(F.sum("first_keys").alias("total"))
    return join_lookup(
        counts.filter("field_name IS NOT NULL"), totals, ["type"]
    ).selectExpr(
        "type.task_type_name",
        "field_name",
        "json_kind",
        "message_count",
        "message_count / total AS share",
    )
