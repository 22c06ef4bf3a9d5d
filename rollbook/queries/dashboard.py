"""Queries for the full dashboard and its individual reports."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import scenarios
from rollbook.operators.cohorts import summarize_cohorts, explode_own_and_all_cohorts
from rollbook.plans import dashboard, reports
from rollbook.queries.inputs import (
    DEFAULT_QUERY_SETTINGS,
    consumer_domains,
    count_daily_events,
    enriched_rows,
    master,
    resolve_output_dir,
    materialize_last_access,
    typed_rows,
)
from rollbook.settings import Settings
from rollbook.sources.documents import publish_documents
from rollbook.sources.tables import read_table


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Refresh the master from downloads or saved copies, publish all reports and return headline metrics."""
    return dashboard.refresh_dashboard(
        read_table(spark, data_dir, "export_archives"),
        read_table(spark, data_dir, "saved_exports"),
        resolve_output_dir(spark, output_dir),
        consumer_domains(spark, data_dir),
        settings,
    )


def dashboard_recompute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Publish all reports from the existing master table and return headline metrics."""
    return dashboard.recompute_dashboard(
        master(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        consumer_domains(spark, data_dir),
        settings,
    )


def report_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Publish the five reports and return one row of compact dashboard JSON per report."""
    return dashboard.publish_dashboard(
        master(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        consumer_domains(spark, data_dir),
        settings,
    ).filter("report != 'RUN'")


def cohort_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Publish the main report for active, legacy and all users, and return one row per metric."""
    summaries = dashboard.build_summaries(
        enriched_rows(spark, data_dir, settings), settings
    )
    return _publish_report(
        "DS", reports.cohort_report(*summaries, settings), output_dir
    )


def zero_progress_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Publish and return never-started enrollment counts, including the top courses and days."""
    enrollments = typed_rows(spark, data_dir, settings)
    return _publish_report(
        "ZP", reports.zero_progress_report(enrollments, settings), output_dir
    )


def company_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Publish and return the five company leaderboards for the all-time, 730-day and 90-day windows."""
    enrollments = enriched_rows(spark, data_dir, settings)
    return _publish_report(
        "CO", reports.company_report(enrollments, settings), output_dir
    )


def comparison_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
) -> DataFrame:
    """Publish and return each cohort's WoW, MoM and YoY enrollments, completions and logins."""
    enrollments = typed_rows(spark, data_dir, settings)
    last_access = materialize_last_access(enrollments, settings)
    cohort_last_seen = summarize_cohorts(
        explode_own_and_all_cohorts(last_access), last_seen="max(last_seen)"
    )
    report = reports.comparison_report(
        cohort_last_seen,
        count_daily_events(enrollments, last_access, settings),
        settings,
    )
    return _publish_report("CMP", report, output_dir)


def settings_impact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_QUERY_SETTINGS,
    alternatives: Mapping[str, Settings] | None = None,
) -> DataFrame:
    """Measure how changing the staff domain, cutover, as-of date, window or time format affects metrics."""
    baseline = settings.pinned()
    if alternatives is None:
        alternatives = {
            "domain": replace(baseline, internal_domain="brelvorqua.example"),
            "cutover": replace(baseline, cutover=date(2025, 1, 31)),
            "as_of": replace(baseline, as_of=date(2025, 2, 3)),
            "window": baseline.with_recent_days(365),
            "time_format": replace(
                baseline, time_formats=(*baseline.time_formats, "dd/MM/yyyy HH:mm")
            ),
        }
    domains = consumer_domains(spark, data_dir)
    return scenarios.settings_impact(
        master(spark, data_dir), baseline, alternatives, domains
    )


def _publish_report(
    name: str, report: reports.Report, output_dir: str | None
) -> DataFrame:
    publish_documents(
        {name: report.document},
        resolve_output_dir(report.table.sparkSession, output_dir),
    )
    return report.table
