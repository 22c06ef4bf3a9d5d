"""Tests for validating, reading and writing export files."""

import random
import zipfile
from pathlib import Path

import pytest
from rollbook.queries import exports as queries
from rollbook.sources.versions import read_published
from tests import plain_exports
from tests.support import (
    assert_tables_equal,
    run_sql_definition,
    make_input_df,
    sort_nulls_first,
    read_input_rows,
    to_sorted_tuples,
)


def saved(spark, *csv_texts):
    rows = (
        {"report_id": report_id, "csv_text": text}
        for report_id, text in enumerate(csv_texts)
    )
    return make_input_df(spark, "saved_exports", rows)


def expected_records(csv_exports):
    return sort_nulls_first(
        (report_id, record_number, *fields)
        for report_id, text in csv_exports
        for record_number, fields in enumerate(
            plain_exports.read_text(text)[1] or [], start=1
        )
    )


def test_saved_sample_exports_match_reference_parser(spark, data_dir, tmp_path):
    csv_exports = [
        (row["report_id"], row["csv_text"])
        for row in read_input_rows(data_dir, "saved_exports")
    ]
    assert to_sorted_tuples(
        queries.csv_scan(spark, data_dir, str(tmp_path))
    ) == expected_records(csv_exports)
    verdicts = [
        (report_id, plain_exports.read_text(text)[0]) for report_id, text in csv_exports
    ]
    rejected_df = read_published(spark, str(tmp_path))
    assert to_sorted_tuples(rejected_df, "report_id", "verdict") == sorted(
        v for v in verdicts if v[1] != "ok"
    )


def test_sample_downloads_match_reference_parser(spark, data_dir):
    parsed_downloads = {
        (row["download_id"], row["report_id"]): plain_exports.read_download(row)
        for row in read_input_rows(data_dir, "export_archives")
    }
    assert to_sorted_tuples(
        queries.validate_downloads(spark, data_dir).drop("member_name")
    ) == sort_nulls_first(
        (*ids, verdict, None if rows is None else len(rows))
        for ids, (verdict, rows) in parsed_downloads.items()
    )
    assert to_sorted_tuples(queries.zip_csv_scan(spark, data_dir)) == sort_nulls_first(
        (download_id, record_number, report_id, *fields)
        for (download_id, report_id), (_, rows) in parsed_downloads.items()
        for record_number, fields in enumerate(rows or [], start=1)
    )


def test_sample_master_round_trips_through_csv(spark, data_dir):
    assert_tables_equal(
        queries.master_csv_save(spark, data_dir),
        run_sql_definition(data_dir, "master_cells"),
    )
