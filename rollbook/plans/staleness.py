"""Track data freshness: which export each report used after every refresh, and its age."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.ordering import with_running_totals
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.exports import scan_downloads, scan_saved_exports
from rollbook.sources.scratch import run_concurrently, write_table
from rollbook.sources.versions import VersionStore

MAX_REPORTS_IN_WARNING = 20

_log = logging.getLogger(__name__)


def build_staleness_log(downloads: DataFrame, saved_copies: DataFrame) -> DataFrame:
    """Return one row per download, using download verdicts and the ``saved_at`` of valid saved copies.

    A report's master is only ever replaced by a newer one, so it is computed as a running maximum.
    A saved copy becomes available at ``saved_at`` and, having no ``requested_at``, ranks below
    every download.
    """
    events = downloads.select(
        "report_id",
        "download_id",
        "landed_at",
        "requested_at",
        F.expr("verdict = 'ok' AS usable"),
    ).union(saved_copies.selectExpr("report_id", "NULL", "saved_at", "NULL", "true"))
    partition_keys = ["report_id"]
    order_by = ["landed_at", "download_id"]
    failure_counts_df = with_running_totals(
        events, partition_keys, order_by, {"failures": "int(NOT usable)"}
    )
    candidate_sql = "struct(requested_at, download_id, ifnull(requested_at, landed_at) AS data_time)"
    max_exprs = {
        "master": f"IF(usable, {candidate_sql}, NULL)",
        "forgiven": "IF(is_download, failures, 0)",
    }
    flagged_df = failure_counts_df.withColumn(
        "is_download", F.expr("usable AND download_id IS NOT NULL")
    )
    outcome = """CASE WHEN master.download_id = download_id THEN 'fresh'
                      WHEN usable THEN 'superseded'
                      WHEN master IS NULL THEN 'missing'
                      WHEN master.download_id IS NULL THEN 'saved_copy'
                      ELSE 'earlier_download' END"""
    return (
        with_running_totals(flagged_df, partition_keys, order_by, max_exprs, "max")
        .filter("download_id IS NOT NULL")
        .selectExpr(
            "download_id",
            "report_id",
            "landed_at",
            f"{outcome} AS outcome",
            "master.download_id AS master_download_id",
            "master.data_time AS data_time",
            "bigint(floor(CAST(landed_at - master.data_time AS decimal(20, 6)))) AS age_seconds",
            "failures - forgiven AS failures_in_row",
        )
    )


def find_stale_reports(log_df: DataFrame) -> DataFrame:
    """Return each report's latest refresh if it fell back to older data or found no master."""
    latest_refresh = F.max_by(
        F.struct(*log_df.columns), F.struct("landed_at", "download_id")
    ).alias("last")
    return (
        log_df.groupBy("report_id")
        .agg(latest_refresh)
        .select("last.*")
        .filter("failures_in_row > 0")
    )


def publish_staleness_log(
    downloads: DataFrame,
    saved_exports: DataFrame,
    root: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish ``log`` and ``stale`` under ``root``, warn about stale reports and return the log."""
    download_scan, saved_scan = run_concurrently(
        lambda: scan_downloads(downloads, settings, keep=["landed_at"]),
        lambda: scan_saved_exports(saved_exports, settings, keep=["saved_at"]),
    )
    with VersionStore(downloads.sparkSession, root).publishing() as path:
        log_df = write_table(
            build_staleness_log(download_scan.verdicts, saved_scan.accepted),
            f"{path}/log",
        )
        stale_df = write_table(find_stale_reports(log_df), f"{path}/stale")
    if top_failures := stale_df.orderBy(F.desc("failures_in_row"), "report_id").take(
        MAX_REPORTS_IN_WARNING
    ):
        summary = ", ".join(f"{row.report_id} ({row.outcome})" for row in top_failures)
        _log.warning(
            "%d stale reports, all listed in %s/stale: %s",
            stale_df.count(),
            path,
            summary,
        )
    return log_df
