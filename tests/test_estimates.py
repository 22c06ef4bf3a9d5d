"""Check the error bounds of approximate queries, on sample data and beyond sketch capacity."""

from collections import Counter, defaultdict

import pytest

from rollbook.operators import sketches
from rollbook.queries import estimates
from tests.support import run_sql_definition, to_sorted_tuples


@pytest.fixture(scope="module")
def cleaned(data_dir):
    return run_sql_definition(data_dir, "clean_enrollments").to_pylist()


@pytest.fixture(scope="module")
def crowd(spark):
    """Return typed rows for 300,000 distinct users at one company, with mostly unique titles."""
    return spark.range(0, 300_000, numPartitions=4).selectExpr(
        "'user' || id AS username",
        "'Acme' AS company_enriched",
        "'East' AS branch",
        "false AS is_internal",
        "'Completed' AS status",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(id % 2 * 31) AS enrollment_date",
        "enrollment_date + make_dt_interval(0, 0, 0, id) AS completion_date",
        "IF(id % 100 = 0, 'CTO', IF(id % 250 = 1, 'Rare', 'title ' || id)) AS job_title",
    )


def assert_close(estimated, exact):
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_value) in zip(estimated, exact):
        assert abs(estimate - exact_value) <= max(1, 0.05 * exact_value)


def test_approx_company_users_is_within_tolerance(spark, data_dir):
    exact = run_sql_definition(data_dir, "company_metrics")
    assert_close(
        to_sorted_tuples(estimates.approx_company_users(spark, data_dir)),
        to_sorted_tuples(exact, "window_name", "company", "enrollments", "users"),
    )


def test_high_cardinality_estimate_is_independent_of_duplicates_and_partitioning(crowd):
    variants = [crowd, crowd.coalesce(1), crowd.union(crowd).repartition(7)]
    user_estimates = {
        n
        for df in variants
        for *_, n in to_sorted_tuples(sketches.approx_company_users(df))
    }
    assert list(user_estimates) == [pytest.approx(300_000, rel=0.03)]


def test_approx_rolling_reach_is_within_tolerance(spark, data_dir, cleaned):
    users_by_branch_month = defaultdict(list)
    for row in cleaned:
        if row["username"] and (enrolled_at := row["enrollment_date"]):
            users_by_branch_month[
                row["branch"], enrolled_at.year * 12 + enrolled_at.month
            ].append(row["username"])
    exact = []
    for branch, month in sorted(users_by_branch_month):
        usernames = [
            name
            for lag in range(12)
            for name in users_by_branch_month.get((branch, month - lag), [])
        ]
        exact.append((branch, month, len(usernames), len(set(usernames))))
    estimated = to_sorted_tuples(estimates.approx_rolling_reach(spark, data_dir))
    assert_close(
        [(b, m.year * 12 + m.month, *rest) for b, m, *rest in estimated], exact
    )


def test_reach_sketches_have_bounded_size(crowd):
    summaries_df = sketches.monthly_reach_summaries(crowd)
    assert all(
        len(sketch) < 20_000 for (sketch,) in to_sorted_tuples(summaries_df, "users")
    )
    reach = to_sorted_tuples(
        sketches.rolling_reach(summaries_df), "enrollments", "users_estimate"
    )
    assert_close(reach, [(150_000, 150_000), (300_000, 300_000)])


def test_approx_completion_times_are_within_rank_error(spark, data_dir, crowd):
    durations = defaultdict(list, {"Acme": range(300_000)})
    company_by_row_id = dict(
        to_sorted_tuples(run_sql_definition(data_dir, "company_scope"))
    )
    for row_id, seconds in to_sorted_tuples(
        run_sql_definition(data_dir, "completion_durations")
    ):
        if row_id in company_by_row_id:
            durations[company_by_row_id[row_id]].append(seconds)
    sample_estimates_df = estimates.approx_completion_times(spark, data_dir)
    estimated = to_sorted_tuples(
        sample_estimates_df.union(sketches.approx_completion_times(crowd))
    )
    assert [row[:2] for row in estimated] == sorted(
        (name, len(d)) for name, d in durations.items()
    )
    for company, n, *quantiles in estimated:
        for q, estimate in zip((0.5, 0.9), quantiles):
            assert estimate in durations[company]
            assert sum(d < estimate for d in durations[company]) <= (q + 0.02) * n
            assert sum(d <= estimate for d in durations[company]) >= (q - 0.02) * n


def test_approx_frequent_titles_are_within_error_bounds(spark, data_dir, cleaned):
    exact = Counter(row["job_title"].lower() for row in cleaned if row["job_title"])
    estimated = dict(
        to_sorted_tuples(estimates.approx_frequent_titles(spark, data_dir).drop("role"))
    )
    assert {
        title for title, n in exact.items() if n >= 0.01 * exact.total()
    } <= estimated.keys()
    for title, estimate in estimated.items():
        assert exact[title] >= 0.005 * exact.total() >= abs(estimate - exact[title])


def test_frequent_title_is_found_when_cardinality_exceeds_sketch_capacity(crowd):
    assert to_sorted_tuples(sketches.approx_frequent_titles(crowd)) == [
        ("cto", pytest.approx(3_000, abs=300), "Executive / C-Suite")
    ]
