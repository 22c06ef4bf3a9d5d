"""Query tests on small inputs with hand-computed results. All people and companies are fictional."""

from datetime import date, datetime

import pytest

from rollbook.queries import all_queries
from tests.support import DEFAULT_ROW, add_parquet_file, to_sorted_tuples

COMPLETED_ROW = {"status": "Completed"}
BOB = {"username": "bob", "last_access": None}
STAFF = {"email": "ada@corp.example"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on one row per dict of overrides to ``DEFAULT_ROW``."""

    def run_query(name, *row_overrides, table="enrollments"):
        rows = (
            {"row_id": n, "update_id": n, **DEFAULT_ROW, **row}
            for n, row in enumerate(row_overrides, 1)
        )
        add_parquet_file(tmp_path, table, rows)
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def on(enrolled_at, completed_at=None):
    return {"enrollment_date": enrolled_at} | (
        COMPLETED_ROW | {"completion_date": completed_at} if completed_at else {}
    )


def test_cube_counts_distinct_users_per_group(run):
    cube = to_sorted_tuples(
        run(
            "engagement_cube",
            COMPLETED_ROW | {"branch": "A"},
            {"branch": "B"},
            BOB | on(None),
        )
    )
    assert [row for row in cube if row[0] in (5, 14, 15)] == [
        (5, "active", "*", "A", "*", 1, 1, 1),
        (5, "active", "*", "B", "*", 1, 0, 1),
        (5, "legacy", "*", "Unspecified", "*", 1, 0, 1),
        (14, "*", "*", "*", "2025", 2, 1, 1),
        (14, "*", "*", "*", "unknown", 1, 0, 1),
        (15, "*", "*", "*", "*", 3, 1, 2),
    ]
    assert len(cube) == 8 * 3 + 6 * 2 + 2


def test_scorecards_break_ties_by_name(run):
    acme_rows = [
        COMPLETED_ROW | {"course": "Z"},
        COMPLETED_ROW | {"course": "Y"},
        BOB | on("2025-02-01"),
    ]
    other_rows = [{"company": "Cog"} | on(None), BOB | {"company": "Bolt"}, STAFF]
    assert to_sorted_tuples(run("company_scorecards", *acme_rows, *other_rows)) == [
        ("Acme", 1, 3, 2, 1, 1, "Y", datetime(2025, 2, 1), 0.6),
        ("Bolt", 2, 1, 1, 0, 1, None, datetime(2025, 1, 5, 9), 0.8),
        ("Cog", 3, 1, 1, 1, 1, None, None, 1.0),
    ]


def test_top_learners_break_ties_by_first_row_within_company(run):
    rows = [
        COMPLETED_ROW | {"company": "Bolt"},
        {"username": "zed"},
        BOB,
        {},
        COMPLETED_ROW | {"username": "cy"},
    ]
    assert to_sorted_tuples(
        run("company_top_learners", *rows, COMPLETED_ROW | {"username": None})
    ) == [
        ("Acme", 1, "cy", 1, 1),
        ("Acme", 2, "zed", 0, 1),
        ("Acme", 3, "bob", 0, 1),
        ("Bolt", 1, "ada", 1, 1),
    ]


def test_company_periods_start_at_midnight(run):
    rows = [
        on("2026-03-12"),
        on("2026-03-11 23:59:59"),
        BOB | on("2025-02-28", "2026-02-01"),
    ]
    assert to_sorted_tuples(
        run("company_period_comparison", *rows, on("2026-03-19") | {"company": "B"})
    ) == [
        ("Acme", "mom", 2, 0, 1, 0, 0, 1),
        ("Acme", "wow", 1, 1, 1, 1, 0, 0),
        ("Acme", "yoy", 2, 1, 1, 1, 1, 0),
    ]


def test_rolling_users_window_covers_90_full_days(run):
    rows = [
        on("2025-01-01", "2030-01-01"),
        BOB | on("2024-12-31"),
        STAFF | on("2025-04-01"),
    ]
    assert to_sorted_tuples(run("company_rolling_users", *rows, on("2024-12-31"))) == [
        ("Acme", date(2024, 12, 31), 2, 2, 0),
        ("Acme", date(2025, 1, 31), 3, 2, 1),
        ("Acme", date(2025, 2, 28), 3, 2, 1),
        ("Acme", date(2025, 3, 31), 1, 1, 1),
    ]


def test_backfill_shifts_events_from_current_to_prior_period(run):
    actual = to_sorted_tuples(
        run("comparison_backfill", on("2025-01-05", "2025-01-12"))
    )
    counts = {(row[1], str(row[2])): row[3:] for row in actual if row[0] == "active"}
    assert len(actual) == 9 * 676
    assert counts["wow", "2025-01-11"] == (1, 0, 0, 0, 1, 0)
    assert counts["wow", "2025-01-12"] == (0, 1, 1, 0, 1, 0)
    assert counts["wow", "2025-01-19"] == (0, 0, 0, 1, 0, 1)
    assert (
        counts["mom", "2025-02-28"] == counts["yoy", "2026-02-01"] == (0, 1, 0, 1, 0, 1)
    )
    assert counts["yoy", "2026-01-31"] == (1, 0, 1, 0, 1, 0)


def test_retention_counts_calendar_months(run):
    rows = [on("2025-01-31"), on("2025-03-01"), on("2025-03-09"), BOB, BOB | on(None)]
    assert to_sorted_tuples(run("learner_retention", *rows)) == [
        (date(2025, 1, 1), 0, 2, 2, 1.0),
        (date(2025, 1, 1), 2, 1, 2, 0.5),
    ]


def test_adjusted_rates_exclude_zero_progress_migration_rows(run):
    migrated_row = on("2024-05-12 23:59:59")
    rows = [
        COMPLETED_ROW,
        migrated_row,
        migrated_row | {"progress": "5"},
        migrated_row | BOB | STAFF,
    ]
    rates = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(run("migration_adjusted_rates", *rows))
    }
    assert rates["all", "all"] == (4, 1, 2, 25.0, 50.0)
    assert rates["active", "external"] == (3, 1, 1, 33.3, 50.0)
    assert rates["legacy", "internal"] == (1, 0, 1, 0.0, 0.0)
    assert rates["legacy", "external"] == (0, 0, 0, 0.0, 0.0)


def test_dedupe_prefers_most_advanced_status_then_latest_date_then_first_row(run):
    rows = [
        on("2026-01-01"),
        COMPLETED_ROW | on(None),
        COMPLETED_ROW,
        COMPLETED_ROW,
        BOB | {"status": "?"},
        BOB | on(None),
    ]
    deduped_df = run("dedupe_enrollments", *rows, {"course": None})
    assert to_sorted_tuples(deduped_df, "username", "row_id", "n_rows") == [
        ("ada", 3, 4),
        ("bob", 6, 2),
    ]


def test_quality_audit_reports_every_issue_per_row(run):
    invalid_row = {
        "username": "NULL",
        "course": None,
        "enrollment_date": "never",
        "status": "done",
    }
    rows = [
        {},
        {},
        {"progress": "0.0"},
        invalid_row,
        COMPLETED_ROW,
        on("2025-01-02", "2025-01-01"),
    ]
    assert to_sorted_tuples(
        run("enrollment_quality_audit", *rows, {"progress": "101"})
    ) == [
        (2, "repeat"),
        (4, "no_course"),
        (4, "no_enrollment_date"),
        (4, "no_username"),
        (4, "unknown_status"),
        (5, "completed_undated"),
        (6, "completed_before_enrolled"),
        (7, "progress_range"),
    ]


def test_quality_profile_distinguishes_missing_padded_and_unparseable_values(run):
    values = [None, "", "N/A", " 5", "5", "5", "50 %"]
    profile_df = run("cell_quality_profile", *({"progress": value} for value in values))
    assert ("progress", 1, 2, 1, 1, 3, 4) in to_sorted_tuples(profile_df)


def test_attribute_conflicts_ignore_blanks_and_are_case_sensitive(run):
    bob_rows = [BOB, BOB | {"job_title": "CTO"}, BOB | {"company": None, "email": None}]
    cy_rows = [{"username": "cy"}, {"username": "cy"} | STAFF]
    assert to_sorted_tuples(
        run("user_attribute_conflicts", {}, {"company": "ACME"}, *bob_rows, *cy_rows)
    ) == [
        ("ada", 2, 0, 0, 2),
        ("cy", 1, 0, 1, 1),
    ]


def test_single_cross_company_user_does_not_merge_identity_groups(run):
    company_domain_pairs = [
        "Acme a",
        "ACME a",
        "Acme-Inc a",
        "Bolt b",
        "Bolt b",
        "Acme b",
        "Solo gmail.com",
    ]
    rows = [
        {
            "username": f"u{n}",
            "company": pair.split()[0],
            "email": f"x@{pair.split()[1]}",
        }
        for n, pair in enumerate(company_domain_pairs)
    ]
    assert to_sorted_tuples(run("company_identity_groups", *rows)) == [
        ("domain", "a", "acme", 3),
        ("domain", "b", "bolt", 2),
        ("name", "acme", "acme", 3),
        ("name", "acme-inc", "acme", 3),
        ("name", "bolt", "bolt", 2),
    ]


def test_recurring_status_starts_new_validity_range(run):
    days = [datetime(2026, 4, day) for day in (1, 2, 2, 3, 4)]
    statuses = ["Enrolled", "Completed", " Enrolled", None, "Enrolled"]
    rows = (
        {"exported_at": day, "status": status} for day, status in zip(days, statuses)
    )
    history_df = run("enrollment_status_history", *rows, table="enrollment_updates")
    assert [row[2:] for row in to_sorted_tuples(history_df)] == [
        (days[0], days[3], "Enrolled", 2),
        (days[3], days[4], "", 1),
        (days[4], None, "Enrolled", 1),
    ]


def test_insights_apply_minimum_size_thresholds(run):
    acme_rows = [
        {"username": f"a{n % 6}"} | (COMPLETED_ROW if n < 5 else {}) for n in range(15)
    ]
    bolt_rows = [
        {"username": f"b{n % 5}", "company": "Bolt"} | COMPLETED_ROW for n in range(14)
    ]
    small_company_rows = [{"company": name} for name in "CCCCCCCCDEF"]
    insights_df = run(
        "company_insights", *acme_rows, *bolt_rows, *small_company_rows
    ).filter("window_name = 'all'")
    actual = to_sorted_tuples(insights_df.drop("window_name"))
    assert [row[:4] for row in actual] == [
        (1, "Acme", 6.0, 15),
        (2, "Acme", 33.3, 15),
        (3, None, 97.5, None),
        (4, "Bolt", 2.8, None),
    ]
    assert all(f"{row[2]:g}" in row[4] and (row[1] or "") in row[4] for row in actual)


def test_completion_curves_right_censor_open_enrollments(run):
    completed_rows = [
        on("2025-01-01", "2025-01-02 23:59:59"),
        on("2025-01-01", "2025-01-06"),
    ]
    censored_rows = [on("2025-01-01"), on("2025-01-08", "2025-02-01"), on("2025-01-11")]
    curve_df = run(
        "completion_curves",
        *completed_rows,
        *censored_rows,
        COMPLETED_ROW,
        on("2025-01-02", "2025-01-01"),
    )
    assert to_sorted_tuples(curve_df) == [
        ("Basics", 1, 4, 1, 0.25),
        ("Basics", 5, 2, 1, 0.625),
    ]


def test_each_settings_scenario_changes_only_related_metrics(run):
    rows = [
        on("2025-01-31") | {"email": "ada@brelvorqua.example"},
        on("2025-06-01") | {"company": "Bolt", "completion_date": "never"},
        on("2024-05-12") | BOB | STAFF | {"last_access": "31/01/2025 09:15"},
    ]
    assert to_sorted_tuples(run("settings_impact", *rows)) == [
        ("as_of", 1, 1, 0, 1, 1, 1, 1, 2),
        ("base", 1, 1, 0, 1, 0, 1, 1, 2),
        ("cutover", 0, 1, 2, 1, 0, 1, 1, 2),
        ("domain", 1, 1, 2, 1, 0, 1, 1, 2),
        ("time_format", 2, 1, 1, 1, 0, 1, 1, 1),
        ("window", 1, 1, 0, 1, 0, 2, 2, 2),
    ]


def test_empty_master_returns_zeros_for_every_scenario(run):
    assert [row[1:] for row in to_sorted_tuples(run("settings_impact"))] == [
        (0,) * 8
    ] * 6
