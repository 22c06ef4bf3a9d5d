"""Tests for selecting and publishing each report's master snapshot."""

from collections import Counter

import pytest
from rollbook.queries.dashboard import dashboard_refresh
from rollbook.queries.updates import snapshot_diff
from rollbook.schema import EXPORT_COLUMNS
from tests import plain_exports
from tests.support import (
    make_download,
    make_export_csv,
    sort_nulls_first,
    read_input_rows,
    to_sorted_tuples,
)

DOWNLOADS = [
    make_download(1, 10, 1, make_export_csv("old")),
    make_download(2, 10, 2, make_export_csv("tied")),
    make_download(3, 10, 2, make_export_csv("ada", "ada", "NULL")),
    make_download(3, 10, 2, make_export_csv("ada", "ada", "NULL")),
    make_download(5, 20, 1, make_export_csv("bob")),
    make_download(4, 20, 2, make_export_csv("failed"), export_status="ERROR"),
    make_download(6, 30, 1, "no,such,headers"),
    make_download(7, 40, 1, "", payload=None),
    make_download(8, 50, 1, make_export_csv()),
]
SAVED_EXPORTS = {
    10: make_export_csv("saved"),
    30: make_export_csv("cy", "di"),
    40: "",
    50: make_export_csv("gone"),
}


@pytest.fixture(scope="module")
def sample_files(data_dir):
    """Return the records of each report's valid saved export and latest usable download."""
    saved_records = {
        row["report_id"]: plain_exports.read_text(row["csv_text"])[1]
        for row in read_input_rows(data_dir, "saved_exports")
    }
    latest_downloads = plain_exports.latest_usable_downloads(
        read_input_rows(data_dir, "export_archives")
    )
    return (
        {
            report_id: rows
            for report_id, rows in saved_records.items()
            if rows is not None
        },
        {report_id: rows for report_id, (_, rows) in latest_downloads.items()},
    )


def test_snapshot_diff_lists_every_user_course_pair_with_changed_counts(
    spark, data_dir, sample_files
):
    def count_by_user_course(records):
        row_counts = Counter()
        completed_counts = Counter()
        for row in (dict(zip(EXPORT_COLUMNS, fields)) for fields in records):
            if row["username"] and row["course"]:
                key = row["username"], row["course"]
                row_counts[key] += 1
                completed_counts[key] += (row["status"] or "").strip() == "Completed"
        return row_counts, completed_counts

    saved_records, downloaded_records = sample_files
    expected = []
    for report_id in saved_records.keys() & downloaded_records.keys():
        (old_counts, old_completed), (new_counts, new_completed) = count_by_user_course(
            saved_records[report_id]
        ), count_by_user_course(downloaded_records[report_id])
        for key in old_counts.keys() | new_counts.keys():
            if (old_counts[key], old_completed[key]) != (
                new_counts[key],
                new_completed[key],
            ):
                change_type = (
                    "added"
                    if not old_counts[key]
                    else "changed" if new_counts[key] else "removed"
                )
                counts = (
                    old_counts[key],
                    new_counts[key],
                    old_completed[key],
                    new_completed[key],
                )
                expected.append((report_id, *key, change_type, *counts))
    assert {row[3] for row in expected} == {"added", "changed", "removed"}
    assert to_sorted_tuples(snapshot_diff(spark, data_dir)) == sort_nulls_first(
        expected
    )
