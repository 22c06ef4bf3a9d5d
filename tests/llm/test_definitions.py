"""Check reports against their SQL definitions, using the sample data plus edge-case rows."""

import duckdb
import pytest

from rollbook.llm import queries
from rollbook.llm.definitions import BENCHMARK_OVERLAP_SQL, NEAR_DUPLICATES_SQL
from tests.llm.support import EDGE_CASE_TEXTS, read_sample_rows, write_tables
from tests.support import assert_tables_equal


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.benchmark_overlap, BENCHMARK_OVERLAP_SQL, id="benchmark_overlap"
        ),
        pytest.param(
            queries.near_duplicates, NEAR_DUPLICATES_SQL, id="near_duplicates"
        ),
    ],
)
def test_report_matches_sql_definition(spark, data_dir, tmp_path, query, sql):
    edge_case_rows = [(None, "word"), *enumerate(EDGE_CASE_TEXTS, start=-100)] * 2
    tables = {
        name: read_sample_rows(data_dir, name) + edge_case_rows
        for name in ("documents", "benchmark")
    }
    input_dir = write_tables(tmp_path, **tables)
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        assert_tables_equal(
            query(spark, input_dir), connection.sql(sql).to_arrow_table()
        )
