"""Input loaders and defaults shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import NoMasterError
from rollbook.operators.cleaning import enrich_company, cast_cells
from rollbook.operators.kpis import aggregate_cohort_metrics
from rollbook.operators.tallies import count_enrollments_by_facet, count_logins
from rollbook.operators.users import aggregate_user_totals
from rollbook.settings import Settings
from rollbook.sources.scratch import materialize, new_scratch_path
from rollbook.sources.tables import has_table, read_table, table_path

# Queries default to fixed reference dates so that results do not depend on the run date.
DEFAULT_QUERY_SETTINGS = Settings(as_of=date(2026, 3, 18))
HOLDOUT_START = date(2025, 9, 1)
FORECAST_START = date(2025, 12, 1)


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw master export."""
    if not has_table(spark, data_dir, "enrollments"):
        raise NoMasterError(
            f"there is no master at {table_path(data_dir, 'enrollments')}"
        )
    return read_table(spark, data_dir, "enrollments")


def consumer_domains(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the consumer email domain table. If it is missing, return ``None`` so the settings' list applies."""
    if not has_table(spark, data_dir, "consumer_domains"):
        return None
    return read_table(spark, data_dir, "consumer_domains", schema="email_domain string")


def typed_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Read the master table and cast its columns."""
    return cast_cells(master(spark, data_dir), settings)


def enriched_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_QUERY_SETTINGS
) -> DataFrame:
    """Read the master table, cast its columns and enrich each row with its company."""
    typed_df = typed_rows(spark, data_dir, settings)
    return enrich_company(typed_df, consumer_domains(spark, data_dir), settings)


def load_user_totals(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Aggregate the master table into per-user totals."""
    return aggregate_user_totals(
        typed_rows(spark, data_dir, settings), settings, attributes=()
    )


def load_user_profiles(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return per-user totals with the job title and company from each user's first external row."""
    return aggregate_user_totals(enriched_rows(spark, data_dir, settings), settings)


def materialize_last_access(enrollments_df: DataFrame, settings: Settings) -> DataFrame:
    """Materialize each user's last access for reuse in cohort assignment and login counts."""
    user_totals_df = aggregate_user_totals(enrollments_df, settings, attributes=())
    return materialize(user_totals_df.select("username", "last_seen", "is_active"))


def load_cohort_metrics(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Aggregate the master table into totals and user counts per cohort."""
    return aggregate_cohort_metrics(load_user_totals(spark, data_dir, settings))


def load_facet_counts(
    spark: SparkSession, data_dir: str, settings: Settings, *facets: str
) -> DataFrame:
    """Count enrollments in the master table by cohort and the given facets."""
    load_rows = enriched_rows if "company" in facets else typed_rows
    return count_enrollments_by_facet(
        load_rows(spark, data_dir, settings), facets, settings
    )


def count_daily_events(
    enrollments_df: DataFrame, last_access_df: DataFrame, settings: Settings
) -> DataFrame:
    """Count enrollments, completions and logins per cohort and day."""
    counts_df = count_enrollments_by_facet(
        enrollments_df, ["enrolled", "completed"], settings, last_access_df
    )
    return counts_df.unionByName(count_logins(last_access_df), allowMissingColumns=True)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path in the shared scratch directory."""
    return output_dir or new_scratch_path(spark, "output")
