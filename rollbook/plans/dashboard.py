"""Dashboard pipeline, from raw exports to published reports.

Each run writes versioned ``master`` and ``reports`` datasets under its output directory.
"""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.functions.nesting import Layout, to_json_expr
from rollbook.functions.sql import sql_literal
from rollbook.functions.times import DAY_LABEL_FORMAT, label, start_of_day
from rollbook.operators.cleaning import (
    CLEANED_COLUMNS,
    conform_schema,
    enrich_company,
    cast_cells,
)
from rollbook.operators.kpis import aggregate_cohort_metrics, dataset_extent
from rollbook.operators.tallies import count_enrollments_by_facet, count_logins
from rollbook.operators.users import aggregate_user_totals
from rollbook.plans import reports
from rollbook.plans.snapshot import OUTCOMES, refresh_snapshot
from rollbook.schema import REQUIRED_COLUMNS
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.documents import publish_documents, read_documents
from rollbook.sources.scratch import materialize, run_concurrently, store

Provenance = Mapping[str, str | int]

# Maps each headline count to its source document and JSON path.
_HEADLINE_COUNT_PATHS = {
    "total_rows": ("DS", "all.all.total"),
    "users": ("META", "tot"),
    "active_users": ("META", "aUsers"),
    "legacy_users": ("META", "lUsers"),
    "completed": ("DS", "all.all.completed"),
    "external_rows": ("DS", "all.all.ext_total"),
    "zero_progress_rows": ("ZP", "total"),
    "companies": ("CO", "all.n_cos"),
    "week_enrollments": ("CMP", "all.wow.enr_cur"),
}


class Summaries(NamedTuple):
    """Materialized aggregates shared by all cohort-level reports."""

    users: DataFrame
    figures: DataFrame
    tallies: DataFrame


def prepare_report_rows(
    master_df: DataFrame,
    consumer_domains: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cast and enrich the master table for reporting. Each scan casts only the columns it needs.

    The output of ``clean_enrollments`` is returned unchanged.
    """
    if set(CLEANED_COLUMNS) <= set(master_df.columns):
        return master_df
    typed_df = cast_cells(
        conform_schema(master_df, ("row_id", *REQUIRED_COLUMNS)), settings
    )
    return enrich_company(typed_df, consumer_domains, settings)


def build_summaries(
    enrollments: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> Summaries:
    """Aggregate enrollments in two passes: one for user totals and one for all facet counts."""
    users = store(aggregate_user_totals(enrollments, settings), "users")
    facet_counts, cohort_metrics, login_counts = run_concurrently(
        lambda: materialize(
            count_enrollments_by_facet(enrollments, settings=settings, users=users)
        ),
        lambda: materialize(aggregate_cohort_metrics(users)),
        lambda: materialize(count_logins(users)),
    )
    return Summaries(
        users,
        cohort_metrics,
        facet_counts.unionByName(login_counts, allowMissingColumns=True),
    )


def publish_dashboard(
    raw_df: DataFrame,
    output_dir: str,
    consumer_domains: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    provenance: Provenance | None = None,
) -> DataFrame:
    """Compute the five reports, publish them together, and return the published documents.

    The reports are ``DS`` (cohorts), ``META`` (cohort split), ``ZP`` (zero progress), ``CO``
    (companies) and ``CMP`` (comparisons). An additional ``RUN`` document records the data's date
    range, the run date and the master table's ``provenance``. Only aggregates are shuffled or
    persisted, never row-level data.
    """
    settings = settings.pinned()
    run_metadata = {
        "date_range": "date_range",
        "as_of": label(start_of_day(settings.report_day), DAY_LABEL_FORMAT),
        "run_date": label(start_of_day(date.today()), DAY_LABEL_FORMAT),
        **{key: sql_literal(value) for key, value in (provenance or {}).items()},
    }
    enrollments = prepare_report_rows(raw_df, consumer_domains, settings)
    cohort_documents, zero_progress, companies = run_concurrently(
        lambda: _build_cohort_documents(
            build_summaries(enrollments, settings), run_metadata, settings
        ),
        lambda: reports.zero_progress_report(enrollments, settings),
        lambda: reports.company_report(enrollments, settings),
    )
    documents = {
        **cohort_documents,
        "ZP": zero_progress.document,
        "CO": companies.document,
    }
    return read_documents(
        raw_df.sparkSession, publish_documents(documents, f"{output_dir}/reports")
    )


def _build_cohort_documents(
    summaries: Summaries, run_metadata: Layout, settings: Settings
) -> dict[str, DataFrame]:
    users, cohort_metrics, facet_counts = summaries
    cohorts, comparisons = run_concurrently(
        lambda: reports.cohort_report(users, cohort_metrics, facet_counts, settings),
        lambda: reports.comparison_report(cohort_metrics, facet_counts, settings),
    )
    return {
        "DS": cohorts.document,
        "META": reports.cohort_split_report(cohort_metrics).document,
        "CMP": comparisons.document,
        "RUN": dataset_extent(cohort_metrics).selectExpr(
            f"{to_json_expr(run_metadata)} AS json"
        ),
    }


def extract_headline_metrics(documents: DataFrame) -> DataFrame:
    """Return one row of headline metrics, read from the published documents to ensure they match."""

    def json_value_sql(report: str, path: str) -> str:
        return (
            f"max(get_json_object(json, '$.{path}')) FILTER (WHERE report = '{report}')"
        )

    return documents.selectExpr(
        *(
            f"bigint({json_value_sql(*location)}) AS {name}"
            for name, location in _HEADLINE_COUNT_PATHS.items()
        ),
        f"{json_value_sql('RUN', 'date_range')} AS date_range",
    )


def recompute_dashboard(
    master_df: DataFrame,
    output_dir: str,
    consumer_domains: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    provenance: Provenance | None = None,
) -> DataFrame:
    """Publish reports from an existing master table (offline run) and return headline metrics."""
    return extract_headline_metrics(
        publish_dashboard(master_df, output_dir, consumer_domains, settings, provenance)
    )


def refresh_dashboard(
    downloads: DataFrame,
    saved_exports: DataFrame,
    output_dir: str,
    consumer_domains: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the master table, publish its reports and return headline metrics (full run).

    The first two columns count the reports with and without a master.
    """
    settings = settings.pinned()
    snapshot = refresh_snapshot(
        downloads, saved_exports, f"{output_dir}/master", settings
    )
    provenance = snapshot.provenance()
    master_count = sum(
        provenance[outcome] for outcome in OUTCOMES if outcome != "missing"
    )
    metrics = recompute_dashboard(
        snapshot.records, output_dir, consumer_domains, settings, provenance
    )
    return metrics.selectExpr(
        f"{master_count}L AS masters", f"{provenance['missing']}L AS missing", "*"
    )
