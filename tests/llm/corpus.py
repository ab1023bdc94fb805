"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import to_sorted_tuples
from tocsin.session import BROADCAST_LIMIT_SETTING, overridden

SYLLABLES = {
    "north": "th er on an ing wh st ed ly".split(),
    "south": "ción ue ña ra do ll ez os ta".split(),
    "east": "ко ва ни пр ст ое ли да ру".split(),
}
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = "words position length start score fingerprint ids row key part range training count verdict shard".split()


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "12 34 !?",
    "Two words",
    "ÉCOLE École école İSTANBUL ΟΔΟΣ ß 😀 任务 e\u0301",
    "no\u00a0 break \u2003 wide\u0085 next\u3000 \x00nul\x1f  it's  'll\n\n\nend ",
    "before<|endoftext|> after <|startoftext|>",
    "again " * 300,
    "x" * 3000,
    generate_text(0, 30_000),
]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, int64 boundary ids, a null id and a duplicate."""
    rows = [(3 * index - 10, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        (2**63 - 1, generate_text(1, 40)),
        (-(2**63), generate_text(2, 40)),
        (None, generate_text(3, 40)),
        *[(77, generate_text(4, 40))] * 2,
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang]) rows, with extra columns to test for name collisions."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return to_sorted_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def run_duckdb_sql(sql: str, **tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return to_sorted_tuples(pa.table(connection.sql(sql)))


def disable_broadcast(spark: SparkSession):
    return overridden(
        spark, {BROADCAST_LIMIT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


def override_arrow_batch_size(spark: SparkSession, batch_size: int = 3):
    return overridden(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    )
