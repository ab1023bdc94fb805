"""Helpers for building small inputs and for comparing results with DuckDB."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tocsin.plans.catalog import expand_fragments
from tocsin.session import MAX_TASK_ROWS_SETTING, overridden
from tocsin.sources.schemas import SCHEMAS

START = datetime(2024, 5, 6, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of the test week."""
    return START + timedelta(seconds=seconds)


def arrow_table(table_name: str, rows: Iterable[Mapping[str, object]]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``, filling missing columns with nulls."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns]),
    )


def frame(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, ())),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def limit_rows_per_task(spark: SparkSession, max_rows: int):
    """Temporarily treat keys with more than roughly ``max_rows`` rows as skewed (too large for one task)."""
    return overridden(spark, {MAX_TASK_ROWS_SETTING: max_rows})


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, rounding floats in the sort key to tolerate floating-point error."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    if isinstance(value, list | dict):
        return (1, repr(value))
    return (0,) if value is None else (1, value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    relation = duckdb.from_arrow(table)
    return list(zip(relation.columns, map(str, relation.types), strict=True))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match DuckDB's result for ``sql`` over ``data_dir``; return the row count."""
    with database(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    actual = result_df.toArrow()
    actual_schema = _column_types(actual)
    expected_schema = _column_types(expected)
    assert (
        actual_schema == expected_schema
    ), f"found columns {actual_schema}, expected {expected_schema}"
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))
    return actual.num_rows


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Expand any shared ``${fragments}`` in ``sql`` and run it in DuckDB over ``data_dir``."""
    with database(data_dir) as connection:
        return connection.sql(expand_fragments(sql)).fetchall()


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
