"""Edge-case tests for the metrics, with hand-computed expected values."""

from datetime import date, datetime, timedelta

from rollbook.functions.numbers import percent
from rollbook.operators import kpis, leaderboards, learners, series, zero_progress
from rollbook.operators.companies import company_metrics, trailing_window
from rollbook.operators.periods import comparison_periods, period_counts
from rollbook.operators.quality import cell_quality_profile
from rollbook.operators.tallies import count_enrollments_by_facet
from rollbook.operators.users import aggregate_user_totals
from rollbook.schema import EXPORT_COLUMNS
from tests.support import make_input_df, make_raw_df, to_sorted_tuples, make_enriched_df

COMPLETED_ROW = {"status": "Completed"}
ALL_COHORT_FILTER = "cohort = 'all'"
ALL_TIME_FILTER = "window_name = 'all'"


def test_rates_round_half_to_even(spark):
    rates_df = spark.range(1).selectExpr(
        percent("1", "16"), percent("3", "16"), percent("0", "0")
    )
    assert rates_df.first() == (6.2, 18.8, 0.0)


def test_histogram_bucket_bounds_are_inclusive(spark):
    completion_counts = [0, 1, 2, 3, 4, 5, 6, 10, 11]
    overrides = [
        {"username": f"u{n}"} | row
        for n in completion_counts
        for row in [{}, *[COMPLETED_ROW] * n]
    ]
    histogram_df = kpis.completion_histogram(
        kpis.aggregate_cohort_metrics(
            aggregate_user_totals(make_enriched_df(spark, *overrides))
        )
    )
    assert [
        n
        for _, n in to_sorted_tuples(
            histogram_df.filter(ALL_COHORT_FILTER), "bucket", "users"
        )
    ] == [1, 1, 2, 2, 2, 1]


def test_role_comes_from_first_external_row_even_if_title_is_null(spark):
    internal_row = {"email": "ada@corp.example", "job_title": "Architect"}
    df = make_enriched_df(
        spark,
        internal_row,
        {"job_title": None},
        {"job_title": "CEO"},
        {"username": None},
    )
    summary_df = learners.role_summary(aggregate_user_totals(df)).filter(
        ALL_COHORT_FILTER
    )
    assert to_sorted_tuples(summary_df, "role", "users", "enrollments") == [
        ("Not Specified", 1, 2)
    ]
    assert (
        to_sorted_tuples(learners.role_enrollments(df), "role")
        == [("Not Specified",)] * 2
    )


def test_top_users_breaks_ties_by_file_order(spark):
    df = make_enriched_df(
        spark,
        {"username": "zed", "job_title": " nan "},
        {},
        {"username": None} | COMPLETED_ROW,
    )
    top_users_df = learners.top_users(aggregate_user_totals(df)).filter(
        ALL_COHORT_FILTER
    )
    assert to_sorted_tuples(top_users_df, "rank", "username", "job_title") == [
        (1, "zed", ""),
        (2, "ada", ""),
    ]


def test_completions_outside_enrollment_months_are_excluded(spark):
    df = make_enriched_df(
        spark,
        COMPLETED_ROW
        | {"enrollment_date": "2024-01-31", "completion_date": "2024-02-01"},
    )
    monthly_df = series.monthly_completions(count_enrollments_by_facet(df)).filter(
        ALL_COHORT_FILTER
    )
    assert to_sorted_tuples(monthly_df, "month_start", "completions") == [
        (date(2024, 1, 1), 0)
    ]


def test_trailing_window_is_anchored_to_latest_row_even_if_internal(spark):
    df = make_enriched_df(
        spark,
        {"enrollment_date": "2024-04-01 12:00:00"},
        {"enrollment_date": "2024-04-01 11:59:59"},
        {"enrollment_date": "2024-06-30 12:00:00", "email": "ada@corp.example"},
    )
    assert to_sorted_tuples(
        trailing_window(df).filter("window_name = 'last90'"), "row_id"
    ) == [(1,)]


def test_company_totals_count_users_per_company_and_require_five_companies_for_share(
    spark,
):
    def compute_totals(companies):
        metrics_df = company_metrics(
            make_enriched_df(spark, *({"company": name} for name in companies))
        )
        totals_df = leaderboards.company_totals(metrics_df).filter(ALL_TIME_FILTER)
        return to_sorted_tuples(totals_df, "total_users", "top_five_share")

    assert compute_totals("ABCD") == [(4, None)]
    assert compute_totals("ABCDE") == [(5, 100.0)]
    assert compute_totals("AAABCDEF") == [(6, 87.5)]


def test_rate_and_intensity_leaderboards_require_minimum_company_size(spark):
    small_rows = [{"company": "Small", "username": f"u{n % 4}"} for n in range(14)]
    large_rows = [{"company": "Large", "username": f"u{n % 5}"} for n in range(15)]
    leaderboards_df = leaderboards.build_company_leaderboards(
        company_metrics(make_enriched_df(spark, *small_rows, *large_rows))
    )
    ranked_df = leaderboards_df.filter(
        f"{ALL_TIME_FILTER} AND board IN ('by_rate', 'by_intensity')"
    )
    assert to_sorted_tuples(ranked_df, "board", "company") == [
        ("by_intensity", "Large"),
        ("by_rate", "Large"),
    ]


def test_comparison_periods_as_of_leap_day(spark):
    periods_df = comparison_periods(spark.sql("SELECT DATE '2024-02-29' AS as_of"))
    assert to_sorted_tuples(
        periods_df, "comparison", "prior_start", "start", "end"
    ) == [
        ("mom", date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)),
        ("wow", date(2024, 2, 16), date(2024, 2, 23), date(2024, 3, 1)),
        ("yoy", date(2022, 2, 1), date(2023, 2, 1), date(2024, 3, 1)),
    ]
    assert to_sorted_tuples(periods_df, "comparison", "range_cur", "range_prior") == [
        ("mom", "February 2024", "January 2024"),
        ("wow", "Feb 23 – Feb 29", "Feb 16 – Feb 22"),
        ("yoy", "Feb 2023 – Feb 2024", "Feb 2022 – Jan 2023"),
    ]


def test_period_start_is_inclusive_and_end_is_exclusive(spark, as_if_large):
    start = datetime(2025, 3, 9, 2, 30)
    end = datetime(2025, 3, 9, 3, 30)
    df = make_enriched_df(
        spark, *({"enrollment_date": str(ts)} for ts in (start, start, end))
    )
    ranges = [
        (start, end),
        (end, start),
        (start, None),
        (start, end + timedelta(microseconds=1)),
    ]
    periods = [
        {"period_id": n, "starts_at": a, "ends_at": b}
        for n, (a, b) in enumerate(ranges)
    ]
    counts_df = period_counts(
        df, aggregate_user_totals(df), make_input_df(spark, "report_periods", periods)
    )
    assert to_sorted_tuples(
        counts_df.filter(ALL_COHORT_FILTER), "period_id", "enrollments"
    ) == [(0, 2), (1, 0), (2, 0), (3, 3)]


def test_bulk_user_requires_at_least_five_zero_progress_enrollments(spark):
    df = make_enriched_df(
        spark, *[{"username": "four"}] * 4, *[{}] * 5, *[{"username": None}] * 6
    )
    kpis_df = zero_progress.zero_progress_kpis(zero_progress.zero_progress_counts(df))
    assert to_sorted_tuples(kpis_df, "total", "bulk_users") == [(15, 1)]


def test_burst_ends_when_gap_exceeds_ten_minutes(spark, as_if_large):
    start = datetime(2025, 1, 1, 23, 45)
    timestamps = [
        start + timedelta(seconds=s) for s in (0, 0, 600, 1200, 1800, 2401, 2402)
    ]
    df = make_enriched_df(
        spark,
        *(
            {"enrollment_date": str(ts), "username": f"u{ts.minute}"}
            for ts in timestamps
        ),
    )
    assert to_sorted_tuples(zero_progress.bulk_enrollment_bursts(df)) == [
        ("Basics", start, timestamps[4], 5, 4)
    ]


def test_quality_profile_lists_every_column_for_empty_export(spark):
    assert to_sorted_tuples(cell_quality_profile(make_raw_df(spark))) == [
        (column, *[0] * 6) for column in sorted(EXPORT_COLUMNS)
    ]
