"""Check that each query with a SQL definition matches it, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.queries import all_queries
from rollbook.queries.definitions import has_definition
from tests import awkward
from tests.support import assert_tables_equal, run_sql_definition

QUERIES_WITH_SQL = [name for name in all_queries() if has_definition(name)]

# Queries that guarantee output even when the input is empty or has no valid dates.
FIXED_ROW_QUERIES = [
    "dashboard_recompute",
    "dashboard_daily_update",
    "company_metrics_incremental",
    "cohort_report",
    "zero_progress_report",
    "company_report",
    "company_totals",
    "comparison_report",
    "migration_adjusted_rates",
    "period_counts",
    "cell_quality_profile",
    "stream_cohort_kpis",
    "stream_recent_companies",
]
CASES = [
    *(
        (dataset, name)
        for dataset in ("sample", "awkward")
        for name in QUERIES_WITH_SQL
    ),
    *(
        (dataset, name)
        for dataset in ("empty", "undated")
        for name in FIXED_ROW_QUERIES
    ),
]


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    tables = awkward.tables()
    undated_rows = [row | {"enrollment_date": "never"} for row in tables["enrollments"]]
    variants = {
        "awkward": tables,
        "empty": tables | {"enrollments": [], "enrollment_updates": []},
        "undated": tables | {"enrollments": undated_rows},
    }
    variant_dirs = {
        name: awkward.write(tmp_path_factory.mktemp(name), t)
        for name, t in variants.items()
    }
    return {"sample": data_dir, **variant_dirs}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield a future per selected case, run concurrently as small queries leave most cores idle."""
    queries = all_queries()
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(dataset, name):
        return queries[name](spark, folders[dataset]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_sql_definition(results, folders, tables, name):
    assert_tables_equal(
        results[tables, name].result(), run_sql_definition(folders[tables], name)
    )
