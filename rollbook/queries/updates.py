"""Incremental updates to the master table between full exports."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.changes import build_status_history
from rollbook.operators.cleaning import enrich_company, cast_cells
from rollbook.plans.daily import update_dashboard
from rollbook.plans.incremental import IncrementalCompanyMetrics
from rollbook.plans.snapshot import preview_refresh
from rollbook.plans.upsert import upsert_enrollments
from rollbook.queries.inputs import (
    DEFAULT_QUERY_SETTINGS,
    consumer_domains,
    enriched_rows,
    master,
    resolve_output_dir,
)
from rollbook.settings import Settings
from rollbook.sources.origins import file_fingerprint, build_origin_id
from rollbook.sources.tables import read_table
from rollbook.sources.versions import publish_table


def enrollment_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Upsert all updates into the master table, then publish and return the result."""
    updates_df = read_table(spark, data_dir, "enrollment_updates")
    output_root = resolve_output_dir(spark, output_dir)
    fingerprint = file_fingerprint(spark, data_dir, "enrollments")
    upsert_result = upsert_enrollments(
        master(spark, data_dir), updates_df, output_root, settings, fingerprint
    )
    return upsert_result.rows.drop("exported_at")


def dashboard_daily_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Apply new updates to the master table and dashboard, and return the metrics for each day."""
    return update_dashboard(
        master(spark, data_dir),
        read_table(spark, data_dir, "enrollment_updates"),
        resolve_output_dir(spark, output_dir),
        consumer_domains(spark, data_dir),
        settings,
        file_fingerprint(spark, data_dir, "enrollments", "consumer_domains"),
    )


def company_metrics_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Apply pending updates in daily batches and return the all-time company metrics."""
    master_df = enriched_rows(spark, data_dir, settings)
    updates_df = cast_cells(read_table(spark, data_dir, "enrollment_updates"), settings)
    # The table path includes the origin ID, so a changed master triggers a full rebuild.
    origin_id = build_origin_id(
        file_fingerprint(spark, data_dir, "enrollments", "consumer_domains"), settings
    )
    metrics_table = IncrementalCompanyMetrics(
        spark, f"{resolve_output_dir(spark, output_dir)}/from-{origin_id}"
    )
    metrics_table.start_from(master_df)
    metrics_table.apply(
        enrich_company(updates_df, consumer_domains(spark, data_dir), settings)
    )
    return metrics_table.read()


def enrollment_status_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Publish each enrollment's status history as validity intervals (SCD Type 2)."""
    updates_df = cast_cells(read_table(spark, data_dir, "enrollment_updates"), settings)
    return publish_table(
        build_status_history(updates_df), resolve_output_dir(spark, output_dir)
    )


def snapshot_diff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Return enrollments that differ between each report's saved export and its new master."""
    return preview_refresh(
        read_table(spark, data_dir, "export_archives"),
        read_table(spark, data_dir, "saved_exports"),
        settings,
    )
