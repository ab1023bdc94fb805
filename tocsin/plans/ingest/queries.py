"""Queries that flatten, validate and profile incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.analysis.uploads import profile_json_keys, audit_offsets
from tocsin.operators.alarms import check_messages
from tocsin.plans.inputs import parsed_uploads
from tocsin.plans.outputs import Outputs
from tocsin.sources.schemas import require_schema
from tocsin.sources.tables import read_table, table_path


def upload_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate reads, offset gaps and re-sent records for each shard of the upload topic."""
    return audit_offsets(read_table(spark, data_dir, "upload_batches"))


def validate_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split messages into clean and quarantine tables, and return the validation errors of the quarantined rows.

    Input with a missing column or a mismatched column type fails schema validation.
    """
    messages = require_schema(
        spark.read.parquet(table_path(data_dir, "probe_messages")), "probe_messages"
    )
    validated = check_messages(messages, read_table(spark, data_dir, "alarm_templates"))
    outputs = Outputs(spark, "validate_messages", output_dir)
    outputs.store("clean", validated.filter("size(faults) = 0").drop("faults"))
    return outputs.store("quarantine", validated.filter("size(faults) > 0")).select(
        "seq", "id", "alarm_id", "faults"
    )
