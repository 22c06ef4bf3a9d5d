"""Tests for parsing raw values and computing derived columns."""

import math
import random
import re
from datetime import date, datetime

import pytest

from rollbook import MissingColumnsError, Settings
from rollbook.operators.cleaning import clean_enrollments, enrich_company, cast_cells
from rollbook.operators.cohorts import segment
from rollbook.operators.rules import with_department, with_role
from rollbook.operators.zero_progress import zero_progress_rows
from tests.support import (
    column_values,
    make_input_df,
    make_raw_df,
    to_sorted_tuples,
    make_enriched_df,
)


def read(spark, input_col, texts, output_col=None, settings=Settings()):
    """Cast each text as an ``input_col`` value and return ``output_col`` (default: ``input_col``)."""
    df = cast_cells(
        make_raw_df(spark, *({input_col: text} for text in texts)), settings
    )
    return column_values(df, output_col or input_col)


def random_mutations(texts, alphabet, count):
    """Yield ``count`` variants of the texts with random insertions, deletions or substitutions."""
    rng = random.Random(7)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        yield text


def reference_parse_timestamp(text):
    text = text.strip()
    if not re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", text, re.ASCII):
        return None
    try:
        timestamp = datetime(*map(int, re.findall(r"\d+", text)))
    except ValueError:
        return None
    return timestamp if 1678 <= timestamp.year <= 2261 else None


def test_timestamp_parsing_matches_strict_reference_on_fuzzed_input(spark):
    seeds = [
        *(
            "2024-02-29 23:59:59",
            "2025-03-09T02:30:00",
            "2024-05-12",
            "1678-01-01 00:00:00",
        ),
        *(
            "1677-12-31 23:59:59",
            "2261-12-31 23:59:59",
            "2262-01-01",
            "2024-1-1 1:2:3.4567",
        ),
        *("20240-1-01 10:00:00", "2024-1-1 1:01:00:00", "2024-1-1 1:1:1+1:00"),
    ]
    texts = [*seeds, *random_mutations(seeds, "0123456789-: T.+Z\t\xa0٢", 20_000)]
    assert read(spark, "enrollment_date", texts) == [
        reference_parse_timestamp(text) for text in texts
    ]


def test_additional_time_formats_can_be_configured(spark):
    texts = [
        "09/03/2025 02:30",
        " 31/01/2025 09:15 ",
        "2025-01-31",
        "31/02/2025 09:15",
        "soon",
    ]
    settings = Settings(time_formats=("dd/MM/yyyy HH:mm",))
    assert read(spark, "last_access", texts, settings=settings) == [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 1, 31, 9, 15),
        datetime(2025, 1, 31),
        None,
        None,
    ]


def test_progress_parses_finite_decimals_and_defaults_to_zero(spark):
    def reference_parse_progress(text):
        is_decimal = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(), re.ASCII
        )
        return float(text) if is_decimal and math.isfinite(float(text)) else 0.0

    seeds = [
        "50",
        "100",
        "12.5",
        "-.5e1",
        "1e999",
        "50%",
        "12,5",
        "Infinity",
        "NaN",
        "0x1p3",
        "1d",
    ]
    texts = [
        *seeds,
        *random_mutations(seeds, "0159.eE+-fd \N{IDEOGRAPHIC SPACE}", 3_000),
    ]
    assert read(spark, "progress", texts) == [
        reference_parse_progress(text) for text in texts
    ]


def test_trim_removes_exactly_unicode_whitespace(spark):
    characters = [chr(code) for code in range(0x3100) if not 0x1C <= code <= 0x1F]
    texts = [text for char in characters for text in (f"{char}x", f"x{char}")]
    assert read(spark, "job_title", texts) == [text.strip() for text in texts]


def test_missing_values_are_filled_before_trimming(spark):
    assert read(spark, "branch", [None, "N/A", " N/A", "  "]) == ["Unspecified"] * 2 + [
        "N/A",
        "",
    ]
    assert read(spark, "mobile", [None, " yes\t"]) == ["NO", "YES"]


def test_missing_value_tokens_can_be_configured(spark):
    settings = Settings(missing_tokens=("it's \\N", "1970-01-01", "-1"))
    assert read(spark, "company", ["NA", "it's \\N"], settings=settings) == ["NA", None]
    assert read(spark, "last_access", ["1970-01-01"], settings=settings) == [None]
    assert read(spark, "progress", ["-1", "-2"], settings=settings) == [0.0, -2.0]
    assert read(spark, "company", ["", None], settings=Settings(missing_tokens=())) == [
        "",
        None,
    ]


def test_is_internal_requires_exact_domain_match(spark):
    emails = [
        " A@Corp.Example ",
        "a@eu.corp.example",
        "a@corp.example.org",
        None,
        "a@own.example",
    ]
    assert read(spark, "email", emails, "is_internal") == [
        True,
        False,
        False,
        False,
        False,
    ]
    custom_settings = Settings(internal_domain="Own.example")
    assert read(spark, "email", emails, "is_internal", custom_settings) == [
        False,
        False,
        False,
        False,
        True,
    ]


def test_company_falls_back_to_non_consumer_email_domain(spark):
    cases = {
        (None, "a@Org.Example"): "org.example",
        (None, "a@gmail.com"): "",
        (None, "a@gmail.com "): "gmail.com ",
        (" nan ", "a@b@c"): "b",
        ("  ", "nobody"): "",
        (None, None): "",
        (" Acme ", "a@gmail.com"): "Acme",
    }
    df = make_enriched_df(
        spark, *({"company": company, "email": email} for company, email in cases)
    )
    assert column_values(df, "company_enriched") == list(cases.values())


@pytest.mark.parametrize("inline_limit", [10, 1])
def test_consumer_domain_table_works_below_and_above_inline_limit(
    spark, monkeypatch, inline_limit
):
    monkeypatch.setattr("rollbook.operators.cleaning.MAX_INLINE_DOMAINS", inline_limit)
    domain_rows = [
        {"email_domain": d} for d in ("free.example", "free.example", "x.example", None)
    ]
    emails = ["a@free.example", "a@gmail.com", None]
    df = cast_cells(
        make_raw_df(spark, *({"company": None, "email": email} for email in emails))
    )
    enriched_df = enrich_company(
        df, make_input_df(spark, "consumer_domains", domain_rows)
    )
    assert column_values(enriched_df, "company_enriched") == ["", "gmail.com", ""]


def test_any_access_after_cutover_marks_all_user_rows_active(spark):
    raw_df = make_raw_df(
        spark,
        {"username": "on time", "last_access": "2024-05-12 00:00:00"},
        {"username": "later", "last_access": "2024-05-12 00:00:01"},
        {"username": "never", "last_access": None},
        {"username": None, "last_access": "2025-01-01"},
        {"username": "later", "last_access": None, "row_id": 10**12},
    )
    assert column_values(clean_enrollments(raw_df), "is_active") == [
        False,
        True,
        False,
        False,
        True,
    ]
    earlier_cutover_df = clean_enrollments(
        raw_df, settings=Settings(cutover=date(2024, 5, 11))
    )
    assert column_values(earlier_cutover_df, "is_active") == [
        True,
        True,
        False,
        False,
        True,
    ]


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="course, email, row_id$"):
        clean_enrollments(
            make_raw_df(spark, {}).drop("email", "course", "branch", "row_id")
        )


def test_missing_optional_columns_get_defaults_but_progress_stays_null(spark):
    raw_df = (
        make_raw_df(spark, {})
        .drop("branch", "company", "progress")
        .selectExpr("*", "7 AS extra")
    )
    cleaned_df = clean_enrollments(raw_df)
    assert to_sorted_tuples(
        cleaned_df, "branch", "company_enriched", "progress", "extra"
    ) == [("Unspecified", "acme.example", None, 7)]
    assert zero_progress_rows(cleaned_df).isEmpty()


def test_first_matching_role_rule_wins(spark):
    roles = {
        "Security Engineer": "Developer / Engineer",
        "IT Ops": "Platform / Cloud / Ops",
        "Contractor": "Executive / C-Suite",
        "VP Sales": "Manager / Director",
        "VP ": "Other",
        "x" * 5000 + " architect": "Architect",
        " NONE ": "Not Specified",
        None: "Not Specified",
    }
    df = make_enriched_df(spark, *({"job_title": title} for title in roles))
    assert column_values(with_role(df), "role") == list(roles.values())


def test_role_rules_can_be_overridden(spark):
    settings = Settings(
        role_rules=(("Nobody", ()), ("Chef's team", ("d'oeuvre", "c++")))
    )
    df = make_enriched_df(
        spark,
        {"job_title": "Hors d'oeuvre"},
        {"job_title": "C++"},
        {"job_title": "CTO"},
    )
    assert column_values(with_role(df, settings=settings), "role") == [
        "Chef's team"
    ] * 2 + ["Other"]


def test_department_is_derived_from_internal_email_local_part(spark):
    departments = {
        "finance@corp.example": "G&A",
        "finance.team@corp.example": "CE Team",
        "Alice.Smith@corp.example": "CE Team",
        "bob@sales@corp.example": "Internal",
        "sales@acme.example": None,
    }
    df = make_enriched_df(spark, *({"email": email} for email in departments))
    assert column_values(with_department(df), "department") == list(
        departments.values()
    )


def test_segment_computes_user_activity_before_filtering(spark):
    df = make_enriched_df(
        spark,
        {"email": "ada@corp.example"},
        {"last_access": None, "status": "Completed"},
        {"last_access": None, "status": "completed"},
        {"last_access": None, "username": "bob"},
    )
    assert to_sorted_tuples(
        segment(df, "external", "active", "Completed"), "row_id"
    ) == [(2,)]
    assert to_sorted_tuples(segment(df, cohort="legacy"), "row_id") == [(4,)]
    assert to_sorted_tuples(segment(df, audience="internal"), "row_id") == [(1,)]
    with pytest.raises(ValueError, match="cohort"):
        segment(df, cohort="dormant")
