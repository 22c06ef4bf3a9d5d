"""Test batch upserts and incremental updates to persisted tables."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from rollbook.operators.cleaning import enrich_company, cast_cells
from rollbook.plans.incremental import IncrementalCompanyMetrics
from rollbook.plans.upsert import upsert_enrollments
from rollbook.queries import updates as queries
from rollbook.queries.inputs import consumer_domains, enriched_rows, master
from rollbook.sources.running import IncrementalTableStore
from rollbook.sources.tables import read_table
from rollbook.sources.versions import HadoopDirectory, VersionStore
from tests import awkward
from tests.support import (
    DEFAULT_ROW,
    add_parquet_file,
    assert_tables_equal,
    run_sql_definition,
    read_input_rows,
    to_sorted_tuples,
)

SPLIT_TIMESTAMP = datetime(2026, 3, 9, 12)


def split_updates(updates_df):
    return [
        updates_df.filter(f"received_at {op} TIMESTAMP_NTZ '{SPLIT_TIMESTAMP}'")
        for op in ("<", ">=")
    ]


def stop(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("updates"), awkward.tables(seed=2))


@pytest.fixture
def updates(spark, folder):
    return read_table(spark, folder, "enrollment_updates")


def test_upsert_is_order_independent_and_idempotent(spark, folder, updates, tmp_path):
    early_df, late_df = split_updates(updates)
    for batch_df in (late_df, early_df, updates):
        result = upsert_enrollments(master(spark, folder), batch_df, str(tmp_path))
    assert_tables_equal(
        result.rows.drop("exported_at"), run_sql_definition(folder, "enrollment_upsert")
    )
    update_rows = run_sql_definition(folder, "update_cells").to_pylist()
    null_key_ids = [
        (row["update_id"],)
        for row in update_rows
        if None in (row["username"], row["course"])
    ]
    assert to_sorted_tuples(result.rejected, "update_id") == sorted(null_key_ids)


def test_interrupted_upsert_preserves_previous_version(
    spark, folder, updates, tmp_path, monkeypatch
):
    upsert_enrollments(master(spark, folder), updates.limit(0), str(tmp_path))
    previous_version = VersionStore(spark, str(tmp_path)).latest()
    monkeypatch.setattr("rollbook.plans.upsert.merge_updates", stop)
    with pytest.raises(InterruptedError):
        upsert_enrollments(master(spark, folder), updates, str(tmp_path))
    assert VersionStore(spark, str(tmp_path)).latest() == previous_version
    assert (
        spark.read.parquet(f"{previous_version}/rows").count()
        == master(spark, folder).count()
    )


def test_company_metrics_ignore_duplicate_and_superseded_batches(
    spark, folder, updates, tmp_path, as_if_large
):
    enriched_updates_df = enrich_company(
        cast_cells(updates), consumer_domains(spark, folder)
    )
    early_df, late_df = split_updates(enriched_updates_df)
    for batch_df in (late_df, early_df, early_df):
        metrics = IncrementalCompanyMetrics(spark, str(tmp_path))
        metrics.start_from(enriched_rows(spark, folder))
        metrics.apply(batch_df)
    assert_tables_equal(
        metrics.read(), run_sql_definition(folder, "company_metrics_incremental")
    )


def test_company_metrics_write_one_batch_per_day_and_skip_applied_days(
    spark, folder, updates, tmp_path
):
    rows = read_input_rows(folder, "enrollment_updates")
    days = sorted({row["received_at"].date() for row in rows})
    enriched_updates_df = enrich_company(
        cast_cells(updates), consumer_domains(spark, folder)
    )
    metrics = IncrementalCompanyMetrics(spark, str(tmp_path))
    metrics.start_from(enriched_rows(spark, folder))
    assert (
        metrics.apply(enriched_updates_df.filter(f"received_at < '{days[4]}'"))
        == days[:4]
    )
    assert metrics.apply(enriched_updates_df) == days[4:]
    assert metrics.apply(enriched_updates_df) == []
    assert_tables_equal(
        metrics.read(), run_sql_definition(folder, "company_metrics_incremental")
    )

    batch_paths = dict(VersionStore(spark, f"{tmp_path}/batches").newest_first())
    assert len(batch_paths) == 1 + len(days)
    first_two_days_df = spark.read.parquet(
        *(f"{batch_paths[n]}/companies" for n in range(3))
    )
    early_rows = [row for row in rows if row["received_at"].date() <= days[1]]
    snapshot_dir = awkward.write(
        tmp_path / "then", awkward.tables(seed=2) | {"enrollment_updates": early_rows}
    )
    totals = [
        row
        for row in to_sorted_tuples(first_two_days_df.groupBy("company").sum())
        if row[2]
    ]
    assert totals == to_sorted_tuples(
        run_sql_definition(snapshot_dir, "company_metrics_incremental")
    )


def test_changed_master_triggers_rebuild(spark, tmp_path):
    input_dir = str(tmp_path)
    timestamps = {"exported_at": SPLIT_TIMESTAMP, "received_at": SPLIT_TIMESTAMP}
    add_parquet_file(
        input_dir, "enrollment_updates", [{"update_id": 1, **timestamps, **DEFAULT_ROW}]
    )
    for user_count, username in enumerate(["bob", "cy"], start=2):
        add_parquet_file(
            input_dir,
            "enrollments",
            [{"row_id": user_count, **DEFAULT_ROW, "username": username}],
        )
        assert (
            queries.enrollment_upsert(spark, input_dir, f"{input_dir}/merged").count()
            == user_count
        )
        assert (
            queries.company_metrics_incremental(spark, input_dir, f"{input_dir}/co")
            .first()
            .users
            == user_count
        )
        assert (
            queries.dashboard_daily_update(spark, input_dir, f"{input_dir}/daily")
            .first()
            .users
            == user_count
        )


def test_daily_update_handles_interruptions_partial_days_and_late_files(
    spark, folder, tmp_path, monkeypatch
):
    rows = sorted(
        read_input_rows(folder, "enrollment_updates"),
        key=lambda row: row["received_at"],
    )
    input_dir = awkward.write(
        tmp_path, awkward.tables(seed=2) | {"enrollment_updates": rows[20:300]}
    )
    output_dir = str(tmp_path / "output")

    def run_and_compare():
        history_df = queries.dashboard_daily_update(spark, input_dir, output_dir)
        assert_tables_equal(
            history_df, run_sql_definition(input_dir, "dashboard_daily_update")
        )
        return max(history_df.collect())

    run_and_compare()
    add_parquet_file(input_dir, "enrollment_updates", rows[300:])
    for step in ("daily_figures", "publish_dashboard"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(f"rollbook.plans.daily.{step}", stop)
            run_and_compare()
    run_and_compare()
    assert VersionStore(spark, f"{output_dir}/merged").latest_number() == 1

    add_parquet_file(input_dir, "enrollment_updates", rows[:20])
    latest_row = run_and_compare()
    merged_path = VersionStore(spark, f"{output_dir}/merged").latest()
    merged_df = spark.read.parquet(f"{merged_path}/rows").drop("exported_at")
    assert_tables_equal(merged_df, run_sql_definition(input_dir, "enrollment_upsert"))
    reports_dir = Path(VersionStore(spark, f"{output_dir}/reports").latest())
    run_info, meta = (
        json.loads((reports_dir / f"{name}.json").read_bytes())
        for name in ("RUN", "META")
    )
    assert (run_info["as_of"], run_info["master"]) == (
        f"{latest_row.run_day:%b %d, %Y}",
        merged_path,
    )
    assert meta["aUsers"] == latest_row.active_users


def test_latest_version_lookup_avoids_full_directory_listing(
    spark, tmp_path, monkeypatch
):
    store = VersionStore(spark, str(tmp_path), shelved=True)
    for version in range(9_890, 10_003):
        with store.publishing(version):
            pass
    listed_entries = []
    list_names = HadoopDirectory.names
    monkeypatch.setattr(
        HadoopDirectory,
        "names",
        lambda *args: listed_entries.extend(list_names(*args)) or list_names(*args),
    )
    assert store.latest_number() == 10_002
    assert len(listed_entries) < 10
    assert [version for version, _ in store.newest_first()] == list(
        range(10_002, 9_889, -1)
    )


def test_cleanup_removes_only_superseded_parts_from_same_run(spark, tmp_path):
    merge_funcs = {"numbers": lambda parts_df: parts_df}
    for batch_ids in (range(1), range(1, 6)):
        store = IncrementalTableStore(
            spark, str(tmp_path), merge_funcs, compact_every=2, retire=True
        )
        for batch_id in batch_ids:
            with store.batch(batch_id) as write:
                write("numbers", spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert to_sorted_tuples(store.read("numbers")) == [
        (batch_id,) for batch_id in range(6)
    ]
    assert list(dict(VersionStore(spark, f"{tmp_path}/batches").newest_first())) == [
        5,
        4,
        3,
        0,
    ]
    assert list(dict(VersionStore(spark, f"{tmp_path}/compacted").newest_first())) == [
        5,
        3,
    ]
