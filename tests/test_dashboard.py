"""Tests for the CLI and the published dashboard documents, using hand-computed results."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from rollbook import Settings
from rollbook.cli import main
from rollbook.plans.dashboard import publish_dashboard
from rollbook.queries.dashboard import report_json
from rollbook.sources.documents import publish_documents
from rollbook.sources.versions import VersionStore, read_published
from tests.support import (
    DEFAULT_ROW,
    add_parquet_file,
    make_download,
    make_export_csv,
    make_raw_df,
    to_sorted_tuples,
)

TITLE = 'Développeur "[1]"\n\\'
ADA = {"job_title": TITLE, "mobile": "Yes", "last_access": "2026-03-17 10:00:00"}
EXPORT = [
    ADA
    | {
        "enrollment_date": "2026-01-31 15:00:00",
        "status": "Completed",
        "completion_date": "2026-03-13",
    },
    ADA
    | {"enrollment_date": "2026-03-02 09:00:00", "course": "More", "job_title": "CEO"},
    {
        "username": "sam",
        "email": "sales@corp.example",
        "enrollment_date": "2026-03-12",
        "status": "In Progress",
        "last_access": "2026-02-03",
    },
]


def read_published_documents(spark, root):
    """Return the text of each JSON document in the latest version, keyed by name."""
    version_dir = Path(VersionStore(spark, str(root)).latest())
    return {file.stem: file.read_text("utf-8") for file in version_dir.glob("*.json")}


def zip_to_rows(*columns):
    """Transpose equal-length column lists into rows."""
    return [list(row) for row in zip(*columns, strict=True)]


@pytest.fixture(scope="module")
def texts(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("dashboard")
    publish_dashboard(
        make_raw_df(spark, *EXPORT),
        str(output_dir),
        settings=Settings(as_of=date(2026, 3, 18)),
    )
    return read_published_documents(spark, output_dir / "reports")


@pytest.fixture(scope="module")
def documents(texts):
    return {name: json.loads(text) for name, text in texts.items()}


def test_documents_are_compact_utf8(texts, documents):
    assert sorted(texts) == ["CMP", "CO", "DS", "META", "RUN", "ZP"]
    for name, text in texts.items():
        assert (
            text
            == json.dumps(documents[name], separators=(",", ":"), ensure_ascii=False)
            + "\n"
        )


def test_cohort_document(documents):
    top_courses = {"top_course_labels": ["Basics"], "top_course_vals": [1]}
    assert list(documents["DS"]) == ["active", "legacy", "all"]
    assert documents["DS"]["active"] == documents["DS"]["all"]
    assert documents["DS"]["all"] == {
        "months": ["Jan 2026", "Feb 2026", "Mar 2026"],
        "ext": {
            "total": 2,
            "completed": 1,
            "in_progress": 0,
            "enrolled_only": 1,
            "completion_rate": 50.0,
            "unique_companies": 1,
            "monthly_enroll": [1, 0, 1],
            "monthly_complete": [0, 0, 1],
            "monthly_inprog": [0, 0, 0],
            **top_courses,
            "top_companies": [["Acme", 2, 1]],
        },
        "int": {
            "total": 1,
            "completed": 0,
            "completion_rate": 0.0,
            "unique_users": 1,
            "avg_comp": 0.0,
            "dept_names": ["Sales"],
            "dept_enroll": [1],
            "dept_complete": [0],
            "dept_rates": [0.0],
            "dept_monthly": [{"label": "Sales", "data": [0, 0, 1]}],
            "top_course_labels": [],
            "top_course_vals": [],
        },
        "profiles": {
            "total_users": 1,
            "avg_completions": 1.0,
            "mobile_pct": 200.0,
            "mobile_yes": 2,
            "dist_labels": [
                "0 courses",
                "1 course",
                "2–3 courses",
                "4–5 courses",
                "6–10 courses",
                "11+ courses",
            ],
            "dist_vals": [0, 1, 0, 0, 0, 0],
            "title_group_labels": ["Other"],
            "title_group_users": [1],
            "title_group_rates": [50.0],
            "title_groups_full": [["Other", 1, 2, 1, 50.0]],
            "top_users": [["ada", "Acme", TITLE, 1, 2]],
            "branch_labels": ["Unspecified"],
            "branch_vals": [2],
        },
        "all": {
            "total": 3,
            "completed": 1,
            "unique_users": 2,
            "completion_rate": 33.3,
            "monthly_enroll": [1, 0, 2],
            "monthly_complete": [0, 0, 1],
            "monthly_logins": [0, 1, 1],
            **top_courses,
            "ext_total": 2,
            "int_total": 1,
        },
    }


def test_empty_cohort_has_all_keys_with_zeros_and_empty_lists(documents):
    legacy_cohort = documents["DS"]["legacy"]
    all_cohort = documents["DS"]["all"]
    assert legacy_cohort["months"] == []
    for section in ("ext", "int", "profiles", "all"):
        expected = {
            key: [] if isinstance(v, list) else 0
            for key, v in all_cohort[section].items()
        }
        if section == "profiles":
            expected |= {
                "dist_labels": all_cohort[section]["dist_labels"],
                "dist_vals": [0] * 6,
            }
        assert legacy_cohort[section] == expected


def test_meta_zero_progress_and_run_documents(documents):
    assert documents["META"] == {"lUsers": 0, "aUsers": 2, "tot": 2, "lPct": 0.0}
    assert documents["ZP"] == {
        "total": 1,
        "migDay": 0,
        "migPct": 0.0,
        "bulkUsers": 0,
        "crsLabels": ["More"],
        "crsVals": [1],
        "dtLabels": ["2026-03-02"],
        "dtVals": [1],
    }
    assert documents["RUN"] == {
        "date_range": "Jan 2026 – Mar 2026",
        "as_of": "Mar 18, 2026",
        "run_date": f"{date.today():%b %d, %Y}",
    }


def test_company_document(documents):
    expected_window = {
        "n_cos": 1,
        "total_users": 1,
        "total_enroll": 2,
        "total_complete": 1,
        "rate": 50.0,
        "by_users": [["Acme", 1, 50.0]],
        "by_vol": [["Acme", 2, 1, 1]],
        "by_rate": [],
        "by_intensity": [],
        "recent": [["Acme", 1, "2026-03-02", 50.0]],
        "insights": ["Acme has the most learners: 1, with 2 enrollments."],
    }
    assert documents["CO"] == {
        "all": expected_window,
        "last24": expected_window,
        "last90": expected_window,
    }


def test_comparison_document(documents):
    def make_period(*values):
        names = ("range", "enr", "cmp", "login")
        return dict(
            zip(
                [f"{name}_{suffix}" for name in names for suffix in ("cur", "prior")],
                values,
            )
        )

    assert documents["CMP"]["legacy"]["last_login"] == "—"
    assert documents["CMP"]["all"] == {
        "last_login": "Mar 17, 2026",
        "wow": make_period("Mar 12 – Mar 18", "Mar 5 – Mar 11", 1, 0, 1, 0, 1, 0),
        "mom": make_period("March 2026", "February 2026", 2, 0, 1, 0, 1, 1),
        "yoy": make_period(
            "Mar 2025 – Mar 2026", "Mar 2024 – Feb 2025", 3, 0, 1, 0, 2, 0
        ),
    }


def test_documents_are_published_atomically(spark, tmp_path):
    def publish(**sql_exprs):
        documents = {
            name: spark.sql(f"SELECT string({expr}) AS json")
            for name, expr in sql_exprs.items()
        }
        publish_documents(documents, str(tmp_path))

    publish(a="1", b="1")
    with pytest.raises(PySparkException):
        publish(a="2", b="raise_error('stopped')")
    assert read_published_documents(spark, tmp_path) == {"a": "1\n", "b": "1\n"}
    publish(a="3", b="3")
    assert read_published_documents(spark, tmp_path) == {"a": "3\n", "b": "3\n"}


def test_offline_mode_publishes_identical_documents_from_existing_master(
    spark, tmp_path, capsys
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    command = [
        "dashboard",
        "--data",
        str(data_dir),
        "--output",
        str(output_dir),
        "--as-of",
        "2025-01-06",
    ]
    add_parquet_file(
        data_dir,
        "export_archives",
        [make_download(1, 1, 1, make_export_csv("ada", "bob"))],
    )

    assert main([*command, "--offline"]) == 1
    assert "there is no master" in capsys.readouterr().err
    assert main(command) == 0
    assert "week_enrollments: 2" in capsys.readouterr().out
    first_run_documents = read_published_documents(spark, output_dir / "reports")
    assert main([*command, "--offline"]) == 0
    assert VersionStore(spark, f"{output_dir}/reports").latest_number() == 1
    assert VersionStore(spark, f"{output_dir}/master").latest_number() == 0
    assert (
        read_published_documents(spark, output_dir / "reports") == first_run_documents
    )


def test_listed_query_can_be_run_by_name(spark, tmp_path, capsys):
    add_parquet_file(tmp_path, "enrollments", [{"row_id": 1, **DEFAULT_ROW}])
    assert main(["list"]) == 0
    assert "cohort_split" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "cohort_split",
                "--data",
                str(tmp_path),
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    result_path = VersionStore(spark, f"{tmp_path}/results/cohort_split").latest()
    assert spark.read.parquet(result_path).first() == (1, 0, 1, 0.0)


def test_query_command_applies_domain_date_and_time_format_options(spark, tmp_path):
    staff = {"email": "ada@school.example", "last_access": "07.01.2025"}
    bob = {"username": "bob", "last_access": "2025-01-05"}
    rows = [staff | {"enrollment_date": "02.01.2025"}, bob]
    add_parquet_file(
        tmp_path,
        "enrollments",
        [{"row_id": n, **DEFAULT_ROW, **r} for n, r in enumerate(rows)],
    )
    options = [
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path),
        "--time-format",
        "dd.MM.yyyy",
    ]
    options += "--internal-domain school.example --cutover 2025-01-06 --as-of 2025-01-09".split()

    def run_query(name, *columns):
        assert main(["query", name, *options]) == 0
        return to_sorted_tuples(
            read_published(spark, f"{tmp_path}/results/{name}"), "cohort", *columns
        )

    assert run_query("overall_kpis", "int_total", "ext_total") == [
        ("active", 1, 0),
        ("all", 1, 1),
        ("legacy", 0, 1),
    ]
    assert run_query("week_over_week", "enr_cur", "enr_prior", "login_cur") == [
        ("active", 0, 1, 1),
        ("all", 1, 1, 2),
        ("legacy", 1, 0, 1),
    ]


def test_run_reports_master_version_and_fallbacks(spark, tmp_path, capsys):
    rows = [
        make_download(1, 1, 1, make_export_csv("ada")),
        make_download(2, 1, 2, ""),
        make_download(3, 2, 1, ""),
    ]
    add_parquet_file(tmp_path, "export_archives", rows)
    assert main(["dashboard", "--data", str(tmp_path), "--output", str(tmp_path)]) == 0
    version = VersionStore(spark, f"{tmp_path}/master").latest()
    expected = {
        "master": version,
        "fresh": 0,
        "earlier_download": 1,
        "saved_copy": 0,
        "missing": 1,
    }
    assert (
        expected.items()
        <= json.loads(
            read_published_documents(spark, tmp_path / "reports")["RUN"]
        ).items()
    )
    captured = capsys.readouterr()
    assert (
        f"master: {version}" in captured.out and "earlier_download: 1" in captured.out
    )
    assert "1 of the reports fell back" in captured.err


@pytest.mark.parametrize(
    "source", ["--exports", "--master-csv", "--cleaned", "--offline"]
)
def test_dashboard_runs_from_each_master_source(spark, tmp_path, capsys, source):
    dir_args = ["--data", str(tmp_path), "--output", str(tmp_path)]
    csv_path = tmp_path / "inbox" / "_master.csv"
    csv_path.parent.mkdir()
    csv_path.write_text(make_export_csv("ada", "bob").replace("2025-01-05", "5/1/2025"))
    if source == "--exports":
        options = [str(csv_path.parent), "--time-format", "d/M/yyyy"]
    elif source == "--offline":
        assert (
            main(["import", str(csv_path), *dir_args[2:], "--time-format", "d/M/yyyy"])
            == 0
        )
        assert "unreadable enrollment_date: 0" in capsys.readouterr().out
        options = []
    else:
        add_parquet_file(
            tmp_path, "enrollments", [{"row_id": n, **DEFAULT_ROW} for n in range(2)]
        )
        query = "master_csv_save" if source == "--master-csv" else "clean_enrollments"
        assert main(["query", query, *dir_args]) == 0
        options = [f"{tmp_path}/{query}"]
    assert (
        main(["dashboard", *dir_args, "--as-of", "2025-01-06", source, *options]) == 0
    )
    assert "week_enrollments: 2" in capsys.readouterr().out
