"""Test the report staleness log against a reference that replays downloads sequentially."""

import random
from datetime import datetime, timedelta
from itertools import takewhile

from rollbook.plans.staleness import publish_staleness_log
from tests.support import (
    make_download,
    make_export_csv,
    make_input_df,
    to_sorted_tuples,
)


def reference_staleness_log(downloads, saved_at):
    def is_usable(row):
        return row["payload"] is not None

    seen = []
    for row in sorted(
        downloads, key=lambda row: (row["landed_at"], row["download_id"])
    ):
        seen.append(row)
        report_history = [
            other for other in seen if other["report_id"] == row["report_id"]
        ]
        versions = [
            (other["requested_at"], other["download_id"])
            for other in filter(is_usable, report_history)
        ]
        saved_time = saved_at.get(row["report_id"], datetime.max)
        master_time, master_id = max(
            versions,
            default=(saved_time if saved_time <= row["landed_at"] else None, None),
        )
        if is_usable(row):
            outcome = "fresh" if master_id == row["download_id"] else "superseded"
        else:
            outcome = (
                "earlier_download"
                if versions
                else "saved_copy" if master_time else "missing"
            )
        age_seconds = master_time and (row["landed_at"] - master_time) // timedelta(
            seconds=1
        )
        consecutive_failures = len(
            list(
                takewhile(lambda other: not is_usable(other), reversed(report_history))
            )
        )
        ids = row["download_id"], row["report_id"]
        yield *ids, row[
            "landed_at"
        ], outcome, master_id, master_time, age_seconds, consecutive_failures


def test_staleness_log_matches_reference_and_warns_of_stale_reports(
    spark, tmp_path, as_if_large, caplog
):
    rng = random.Random(4)

    def random_timestamp():
        return datetime(
            2026, 3, rng.randint(1, 12), 0, 0, 0, rng.choice([0, 0, 500_000])
        )

    downloads = [
        make_download(n, rng.choice([0, n % 40]), rng.randint(1, 12), make_export_csv())
        | {"landed_at": random_timestamp()}
        | rng.choice([{}, {"payload": None}, {"payload": None}])
        for n in range(300)
    ]
    saved_at = {report_id: random_timestamp() for report_id in range(20)}
    saved_exports = [
        {
            "report_id": n,
            "saved_at": saved_at[n % 20],
            "csv_text": make_export_csv() if n < 20 else "",
        }
        for n in range(30)
    ]
    input_dfs = make_input_df(spark, "export_archives", downloads * 2), make_input_df(
        spark, "saved_exports", saved_exports
    )
    expected = list(reference_staleness_log(downloads, saved_at))
    assert to_sorted_tuples(publish_staleness_log(*input_dfs, str(tmp_path))) == sorted(
        expected
    )
    assert len({row[3] for row in expected}) == 5
    stale_count = sum(
        failures > 0 for failures in {row[1]: row[-1] for row in expected}.values()
    )
    assert f"{stale_count} stale reports" in caplog.text
