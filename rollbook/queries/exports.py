"""Queries that validate, read and save export files."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.snapshot import refresh_snapshot
from rollbook.plans.staleness import publish_staleness_log
from rollbook.queries.inputs import DEFAULT_QUERY_SETTINGS, master, resolve_output_dir
from rollbook.schema import EXPORT_COLUMNS
from rollbook.settings import Settings
from rollbook.sources.exports import (
    describe_headers,
    scan_downloads,
    scan_folder,
    scan_saved_exports,
)
from rollbook.sources.master_csv import load_master_csv, save_master_csv
from rollbook.sources.tables import read_table
from rollbook.sources.versions import publish_table


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized column names, layout and missing columns of each saved export."""
    return describe_headers(read_table(spark, data_dir, "saved_exports"))


def csv_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
    exports: str | None = None,
) -> DataFrame:
    """Read records from valid saved exports, or files under ``exports``, and publish the rejects."""
    if exports:
        return _read_folder_records(spark, exports, output_dir, settings)
    scan = scan_saved_exports(read_table(spark, data_dir, "saved_exports"), settings)
    publish_table(scan.rejected, resolve_output_dir(spark, output_dir))
    return scan.records()


def validate_downloads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Report whether each download can replace a master, or else its first validation error."""
    scan = scan_downloads(read_table(spark, data_dir, "export_archives"), settings)
    return scan.verdicts.select(
        "download_id", "report_id", "verdict", "member_name", "n_rows"
    )


def zip_csv_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
    exports: str | None = None,
) -> DataFrame:
    """Read records from valid downloads, or files under ``exports``, and publish the rejects."""
    if exports:
        return _read_folder_records(spark, exports, output_dir, settings)
    scan = scan_downloads(read_table(spark, data_dir, "export_archives"), settings)
    publish_table(scan.rejected, resolve_output_dir(spark, output_dir))
    return scan.records().select(
        "download_id", "record_no", "report_id", *EXPORT_COLUMNS
    )


def snapshot_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Publish a new master table and return the source used for each report."""
    return refresh_snapshot(
        read_table(spark, data_dir, "export_archives"),
        read_table(spark, data_dir, "saved_exports"),
        resolve_output_dir(spark, output_dir),
        settings,
    ).outcomes


def refresh_staleness_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Publish a log of which export the report used at each refresh and how old it was."""
    return publish_staleness_log(
        read_table(spark, data_dir, "export_archives"),
        read_table(spark, data_dir, "saved_exports"),
        resolve_output_dir(spark, output_dir),
        settings,
    )


def master_csv_save(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Write the master table as CSV files and return the rows read back from them."""
    output_root = resolve_output_dir(spark, output_dir)
    save_master_csv(master(spark, data_dir), output_root)
    return load_master_csv(spark, output_root, settings)


def _read_folder_records(
    spark: SparkSession, input_dir: str, output_dir: str | None, settings: Settings
) -> DataFrame:
    """Return records with their source ``path``; publish rejected and skipped files with the reason."""
    scan = scan_folder(spark, input_dir, settings)
    skipped_df = scan.skipped.selectExpr("path", "'skipped' AS verdict", "reason")
    publish_table(
        scan.rejected.union(skipped_df), resolve_output_dir(spark, output_dir)
    )
    return scan.records()
