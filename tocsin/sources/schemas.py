"""Schemas of all inputs. ``test_time`` is the probe's timestamp in epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SCHEMAS = {
    # One row per measurement; seq is its unique arrival sequence number and id identifies the probe task.
    "probe_messages": (
        "seq bigint, received_at timestamp, id string, task_type_name string, alarm_id string, "
        "test_time bigint, jitter double, time_cost double, dns_cost double, alarm_info_detail string"
    ),
    # One row per record in the upload topic; the payload should be a JSON array of measurements.
    "upload_batches": "log_offset bigint, shard bigint, received_at timestamp, payload string",
    # One row per alarm submitted by an external matcher, with its own escalation policy.
    "alarm_feed": (
        "seq bigint, received_at timestamp, task_id string, alarm_id string, alarm_info_detail string, "
        "score double, strategy string, window_size bigint, threshold bigint, interval_min bigint, "
        "test_time bigint"
    ),
    "probe_tasks": "task_id string, task_type_name string, alarm_id string, interval_min bigint",
    "alarm_templates": "id string, task_type_name string, delete_flag int",
    "template_scans": "id string, scanned_at timestamp, task_type_name string, delete_flag int",
    "rule_files": "file_name string, modified_at timestamp, body string",
    # One row per manual edit of a rule file; a null body marks a deletion.
    "rule_edits": "edit_id bigint, file_name string, modified_at timestamp, body string",
    "stored_rules": (
        "rule_id string, priority int, scope_field string, scope_value string, metric string, bound double, "
        "keep_existing boolean, detail_template string, rule_version bigint"
    ),
    "custom_rules": "rule_id string, priority int, condition_sql string, detail_sql string",
    "alarm_policies": (
        "alarm_id string, strategy string, size_s int, slide_s int, offset_s int, threshold int"
    ),
}

METRICS = ("jitter", "time_cost", "dns_cost")


def require_schema(df: DataFrame, table: str) -> DataFrame:
    """Return ``df``, or raise if a column in the schema of ``table`` is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(f"not a {table} table: {'; '.join(errors)}")
    return df
