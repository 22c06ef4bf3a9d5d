"""Data quality checks that find problems in an export and the rows and users they affect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import (
    parse_number,
    parse_timestamp,
    is_missing_token,
    strip_whitespace,
)
from rollbook.functions.enrollment import HAS_PAIR, HAS_USER, IS_COMPLETED, IS_EXTERNAL
from rollbook.functions.sql import create_values_df, aliased_columns, quoted
from rollbook.functions.text import not_blank
from rollbook.functions.totals import (
    merge_partial_aggregates,
    aggregate_rows,
    row_count,
)
from rollbook.operators.cleaning import conform_schema, cast_cells
from rollbook.operators.skew import file_block_salt, lookup_join
from rollbook.schema import (
    EXPORT_COLUMNS,
    COMPLETED,
    ENROLLED,
    IN_PROGRESS,
    TIMESTAMP_COLUMNS,
)
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.scratch import store

# Known statuses, ordered from least to most advanced.
STAGES = (ENROLLED, IN_PROGRESS, COMPLETED)

# Row-level checks on typed rows. Each predicate is true when the row has the problem.
ROW_QUALITY_CHECKS = {
    "no_username": "username IS NULL",
    "no_course": "course IS NULL",
    "no_enrollment_date": "enrollment_date IS NULL",
    "unknown_status": f"status NOT IN ({quoted(*STAGES)})",
    "completed_undated": f"{IS_COMPLETED} AND completion_date IS NULL",
    "completed_before_enrolled": f"{IS_COMPLETED} AND completion_date < enrollment_date",
    "progress_range": "progress NOT BETWEEN 0 AND 100",
}


def cell_quality_profile(
    raw_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the missing, whitespace-padded and unparseable raw values in each export column.

    Values are grouped first, so each distinct value is checked only once.
    """
    is_unparseable = f"""CASE
        WHEN column_name IN ({quoted(*TIMESTAMP_COLUMNS)})
            THEN {parse_timestamp("cell", formats=settings.time_formats)} IS NULL
        WHEN column_name = 'progress' THEN {parse_number("cell")} IS NULL END"""
    metrics = aliased_columns(
        n_null="sum(count) FILTER (WHERE cell IS NULL)",
        n_token="sum(count) FILTER (WHERE NOT is_present)",
        n_padded=f"sum(count) FILTER (WHERE is_present AND cell != {strip_whitespace('cell')})",
        n_invalid=f"sum(count) FILTER (WHERE is_present AND {is_unparseable})",
        n_distinct="count_if(is_present)",
        max_length="bigint(max(length(cell)) FILTER (WHERE is_present))",
    )
    return (
        conform_schema(raw_df)
        .unpivot([], list(EXPORT_COLUMNS), "column_name", "cell")
        .groupBy("column_name", "cell")
        .count()
        .withColumn(
            "is_present",
            F.expr(f"NOT {is_missing_token('cell', settings.missing_tokens)}"),
        )
        .unionByName(
            create_values_df(raw_df.sparkSession, "column_name", EXPORT_COLUMNS),
            allowMissingColumns=True,
        )
        .groupBy("column_name")
        .agg(*metrics)
        .fillna(0)
    )


def enrollment_quality_audit(
    raw_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per ``row_id`` and ``problem`` that distorts a metric or excludes the row from one."""
    checks_sql = ", ".join(
        f"IF({check}, '{problem}', NULL)"
        for problem, check in ROW_QUALITY_CHECKS.items()
    )
    problems_df = cast_cells(raw_df, settings).selectExpr(
        "row_id", f"explode(array({checks_sql})) AS problem"
    )
    return problems_df.dropna().union(
        _find_duplicate_row_ids(raw_df).withColumn("problem", F.lit("repeat"))
    )


def _find_duplicate_row_ids(raw_df: DataFrame) -> DataFrame:
    """Return the ``row_id`` of each row whose raw values exactly duplicate an earlier row.

    Only rows that share a hash with another row are compared column by column.
    """
    hashed_df = conform_schema(raw_df).select(
        "row_id", *EXPORT_COLUMNS, F.xxhash64(*EXPORT_COLUMNS).alias("digest")
    )
    duplicate_hashes_df = store(
        hashed_df.groupBy("digest").count().filter("count > 1").select("digest"),
        "digests",
    )
    candidates_df = store(
        lookup_join(hashed_df, duplicate_hashes_df, ["digest"], file_block_salt()).drop(
            "digest"
        ),
        "suspects",
    )

    # Duplicates are partially aggregated before the shuffle and the join key is the unique row id,
    # so a heavily duplicated row does not cause skew.
    first_occurrences_df = candidates_df.groupBy(*EXPORT_COLUMNS).agg(
        *aliased_columns(row_id="min(row_id)")
    )
    return candidates_df.select("row_id").join(
        first_occurrences_df, "row_id", "left_anti"
    )


def dedupe_enrollments(df: DataFrame) -> DataFrame:
    """Keep the enrollment with the most advanced status for each user and course.

    Ties are broken by latest enrollment date, then by lowest ``row_id``.
    """
    sort_key = f"struct(array_position(array({quoted(*STAGES)}), status), enrollment_date, ~row_id)"
    best_row_sql = (
        f"max_by(struct(row_id, status, enrollment_date, completion_date), {sort_key})"
    )
    return (
        df.filter(HAS_PAIR)
        .groupBy("username", "course")
        .agg(*aliased_columns(best=best_row_sql, n_rows="count(*)"))
        .select("username", "course", "best.*", "n_rows")
    )


def user_attribute_conflicts(df: DataFrame) -> DataFrame:
    """Return users with conflicting company, job title or audience values across their rows."""
    aggregates = {
        "internal_rows": row_count("is_internal"),
        "external_rows": row_count(IS_EXTERNAL),
    }
    distinct_counts = aliased_columns(
        companies=f"count(DISTINCT IF({not_blank('company_enriched')}, company_enriched, NULL))",
        job_titles="count(DISTINCT nullif(job_title, ''))",
    )
    return (
        df.filter(HAS_USER)
        .groupBy("username", "company_enriched", "job_title")
        .agg(*aggregate_rows(aggregates))
        .groupBy("username")
        .agg(*distinct_counts, *merge_partial_aggregates(aggregates))
        .filter(
            "companies > 1 OR job_titles > 1 OR (internal_rows > 0 AND external_rows > 0)"
        )
    )
