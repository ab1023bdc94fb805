"""Compare each query that has a SQL equivalent against that SQL run in DuckDB."""

import pytest

from tests.support import assert_matches_sql
from tocsin.plans.catalog import all_queries, sql_statements

QUERIES, SQL = all_queries(), sql_statements()
# Streaming jobs are tested on the edge-case data, split into micro-batches, in test_job_results.py.
BATCH_QUERIES = [
    name
    for name in SQL
    if name == "job_template_rule_sync" or not name.startswith(("job_", "stream_"))
]


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in SQL:
        assert_matches_sql(result_df, SQL[name], empty_dir)
    else:
        assert result_df.isEmpty()
