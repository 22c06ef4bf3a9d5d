"""Test that streaming jobs match batch results despite out-of-order data and restarts."""

import random
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from rollbook import MasterChangedError
from rollbook.queries.inputs import consumer_domains, typed_rows
from rollbook.sources.tables import stream_table
from rollbook.sources.versions import VersionStore
from rollbook.streaming.downloads import DownloadIngest
from rollbook.streaming.enrollments import CohortKpis, MonthlyActivity, RecentCompanies
from rollbook.streaming.updates import CompletionNotices, EnrollmentState, UpdateMonitor
from tests import awkward, plain_exports
from tests.support import (
    add_parquet_file,
    assert_tables_equal,
    run_sql_definition,
    sort_nulls_first,
    read_input_rows,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("streams"), awkward.tables(seed=3))


def inject_failure(job, failure_point):
    """Make a job fail just ``before`` or just ``after`` it commits its next batch."""
    original_batch = job.tables.batch

    @contextmanager
    def failing_batch(batch_id):
        with original_batch(batch_id) as write:
            yield write
            if failure_point == "before":
                raise InterruptedError
        raise InterruptedError

    job.tables.batch = failing_batch
    return job


def run_with_restarts(spark, job_factory, table, rows, tmp_path):
    """Stream the rows as three files, injecting failures before and after a batch commit."""
    landing_dir = str(tmp_path / "landing")
    job_dir = str(tmp_path / "job")
    chunk_size = len(rows) // 3
    add_parquet_file(landing_dir, table, rows[:chunk_size])
    job_factory(job_dir).catch_up(stream_table(spark, landing_dir, table))

    add_parquet_file(landing_dir, table, rows[chunk_size:-chunk_size])
    for failure_point in ("before", "after"):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            inject_failure(job_factory(job_dir), failure_point).catch_up(
                stream_table(spark, landing_dir, table)
            )

    add_parquet_file(landing_dir, table, rows[-chunk_size:])
    job = job_factory(job_dir)
    job.catch_up(stream_table(spark, landing_dir, table))
    assert job.tables.last_batch() == 2
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/2").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert VersionStore(spark, f"{job_dir}/compacted").latest_number() == 1
    return job


def shuffled(rows):
    return random.Random(9).sample(rows, len(rows))


@pytest.mark.parametrize(
    ("name", "table", "job_class", "inputs"),
    [
        ("stream_cohort_kpis", "enrollments", CohortKpis, []),
        ("stream_monthly_activity", "enrollments", MonthlyActivity, []),
        ("stream_enrollment_state", "enrollment_updates", EnrollmentState, []),
        ("stream_update_monitor", "enrollment_updates", UpdateMonitor, []),
        (
            "stream_completion_notices",
            "enrollment_updates",
            CompletionNotices,
            [typed_rows],
        ),
    ],
)
def test_stream_matches_batch_with_restarts_and_out_of_order_data(
    spark, folder, tmp_path, name, table, job_class, inputs
):
    def make_job(job_dir):
        return job_class(
            spark,
            job_dir,
            *(read_input(spark, folder) for read_input in inputs),
            compact_every=2,
        )

    job = run_with_restarts(
        spark, make_job, table, shuffled(read_input_rows(folder, table)), tmp_path
    )
    assert_tables_equal(job.result(), run_sql_definition(folder, name))


def test_completion_notices_raise_on_resume_with_changed_master(
    spark, folder, tmp_path
):
    CompletionNotices(spark, str(tmp_path), typed_rows(spark, folder))
    with pytest.raises(MasterChangedError, match="another master"):
        CompletionNotices(spark, str(tmp_path), typed_rows(spark, folder).limit(5))


def test_recent_companies_expire_as_window_advances(spark, folder, tmp_path):
    def make_job(job_dir):
        return RecentCompanies(
            spark, job_dir, consumer_domains(spark, folder), compact_every=2
        )

    rows = sorted(
        read_input_rows(folder, "enrollments"),
        key=lambda row: row["enrollment_date"] or "",
    )
    job = run_with_restarts(spark, make_job, "enrollments", rows, tmp_path)
    assert_tables_equal(
        job.result(), run_sql_definition(folder, "stream_recent_companies")
    )


def test_ingest_keeps_latest_usable_download_per_report(spark, data_dir, tmp_path):
    def make_job(job_dir):
        return DownloadIngest(spark, job_dir, compact_every=2)

    downloads = read_input_rows(data_dir, "export_archives")
    job = run_with_restarts(
        spark, make_job, "export_archives", shuffled(downloads * 2), tmp_path
    )
    assert to_sorted_tuples(job.result()) == sort_nulls_first(
        (report_id, row_number, download_id, *cells)
        for report_id, (download_id, records) in plain_exports.latest_usable_downloads(
            downloads
        ).items()
        for row_number, cells in enumerate(records, start=1)
    )
    verdicts = {
        (row["download_id"], plain_exports.read_download(row)[0]) for row in downloads
    }
    expected_rejected = sorted(entry for entry in verdicts if entry[1] != "ok")
    assert (
        to_sorted_tuples(job.rejected(), "download_id", "verdict") == expected_rejected
    )
