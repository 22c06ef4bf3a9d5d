"""Metrics on never-started enrollments and the bulk enrollments that cause most of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrollment import (
    AUDIENCE,
    IS_COMPLETED,
    IS_NEVER_STARTED,
    on_cutover_day,
)
from rollbook.functions.numbers import percent
from rollbook.functions.sql import create_values_df, aliased_columns
from rollbook.functions.times import start_of_day
from rollbook.functions.totals import (
    merge_partial_aggregates,
    aggregate_rows,
    max_of,
    min_of,
    row_count,
    sum_columns,
)
from rollbook.operators.cohorts import (
    AUDIENCES,
    aggregate_by_cohort,
    explode_every_cohort,
)
from rollbook.operators.ordering import top_k
from rollbook.operators.skew import file_block_salt, lookup_join, with_key_totals
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.scratch import materialize

SLOTS_PER_BUCKET = 144

# Aggregates tracked for each run of closely spaced enrollments.
_RUN_AGGREGATES = {
    "started_at": min_of("enrollment_date"),
    "ended_at": max_of("enrollment_date"),
    "first_slot": min_of("slot"),
    "last_slot": max_of("slot"),
    "enrollments": row_count(),
}


def zero_progress_rows(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return never-started enrollments with flags for the cutover day and bulk-enrolled users."""
    never_started_df = df.filter(IS_NEVER_STARTED).select(
        "row_id", "username", "course", "enrollment_date"
    )
    flag_cols = aliased_columns(
        on_cutover_day=on_cutover_day(settings),
        bulk_user=f"ifnull(idle_rows >= {settings.bulk_threshold}, false)",
    )
    counted_df = with_key_totals(
        never_started_df, ["username"], {"idle_rows": row_count()}, file_block_salt()
    )
    return counted_df.select(*never_started_df.columns, *flag_cols)


def zero_progress_counts(df: DataFrame) -> DataFrame:
    """Count never-started ``enrollments`` by ``section`` (course, day or username) and ``label``."""
    return (
        df.filter(IS_NEVER_STARTED)
        .withColumn("day", F.expr("string(date(enrollment_date))"))
        .unpivot([], ["course", "day", "username"], "section", "label")
        .groupBy("section", "label")
        .agg(*aliased_columns(enrollments="count(*)"))
    )


def zero_progress_kpis(
    counts_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row of KPIs: never-started enrollments, those on the cutover day, and bulk users."""
    total = "sum(enrollments) FILTER (WHERE section = 'day')"
    cutover_total = f"sum(enrollments) FILTER (WHERE section = 'day' AND label = '{settings.cutover}')"
    is_bulk = f"section = 'username' AND enrollments >= {settings.bulk_threshold}"
    metrics = aliased_columns(
        total=total,
        cutover_day=cutover_total,
        cutover_pct=percent(cutover_total, total),
        bulk_users=f"count(label) FILTER (WHERE {is_bulk})",
    )
    return counts_df.agg(*metrics).fillna(0)


def top_zero_progress_courses_and_days(
    counts_df: DataFrame, max_courses: int = 12, max_days: int = 10
) -> DataFrame:
    """Return the courses and enrollment days with the most never-started enrollments."""
    labelled_df = counts_df.filter("section IN ('course', 'day') AND label IS NOT NULL")
    return (
        top_k(
            labelled_df,
            ["section"],
            [F.desc("enrollments"), "label"],
            max(max_courses, max_days),
        )
        .filter(f"rank <= IF(section = 'course', {max_courses}, {max_days})")
        .select("section", "rank", "label", "enrollments")
    )


def migration_adjusted_rates(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute raw and migration-adjusted completion rates by cohort and audience.

    The adjusted rate excludes never-started enrollments from the cutover day.
    """
    aggregates = {
        "total": row_count(),
        "completed": row_count(IS_COMPLETED),
        "excluded": row_count(IS_NEVER_STARTED, on_cutover_day(settings)),
    }
    rate_cols = aliased_columns(
        rate=percent("completed", "total"),
        adjusted_rate=percent("completed", "total - excluded"),
    )
    all_groups_df = explode_every_cohort(
        create_values_df(df.sparkSession, "audience", AUDIENCES)
    )
    return (
        aggregate_by_cohort(df, ["is_internal"], aggregates, df, settings)
        .withColumn("audience", F.expr(f"explode(array({AUDIENCE}, 'all'))"))
        .unionByName(all_groups_df, allowMissingColumns=True)
        .groupBy("cohort", "audience")
        .agg(*sum_columns(*aggregates))
        .fillna(0)
        .select("*", *rate_cols)
    )


def bulk_enrollment_bursts(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS, max_gap_seconds: int = 600
) -> DataFrame:
    """Sessionize never-started enrollments per course to detect bulk enrollment bursts.

    Time is divided into slots of ``max_gap_seconds``, so a slot never spans two bursts, however
    many users were enrolled at once. Slots are first merged within buckets of about a day, and
    only runs at a bucket boundary are then merged across the whole course. Rows are joined back
    by slot only to count distinct users.
    """
    slot_sql = f"floor(bigint(enrollment_date - {start_of_day(settings.cutover)}) / {max_gap_seconds})"
    never_started_df = materialize(
        df.filter(IS_NEVER_STARTED).selectExpr(
            "row_id", "username", "course", "enrollment_date", f"{slot_sql} AS slot"
        )
    ).dropna(subset=["course", "slot"])

    is_interior_run = (
        f"{_slot_bucket_sql('first_slot - 1')} = {_slot_bucket_sql('last_slot + 1')}"
    )
    burst_cols = ("course", "started_at", "ended_at", "enrollments")
    burst_slots_df = materialize(
        never_started_df.groupBy("course", "slot")
        .agg(*aggregate_rows(_RUN_AGGREGATES))
        .transform(_merge_adjacent_runs, _slot_bucket_sql("slot"), max_gap_seconds)
        .transform(
            _merge_adjacent_runs,
            f"IF({is_interior_run}, stretch, NULL)",
            max_gap_seconds,
        )
        .filter(f"enrollments >= {settings.bulk_threshold}")
        .selectExpr(*burst_cols, "explode(sequence(first_slot, last_slot)) AS slot")
    )
    return (
        lookup_join(
            never_started_df, burst_slots_df, ["course", "slot"], file_block_salt()
        )
        .groupBy(*burst_cols)
        .agg(*aliased_columns(users="count(DISTINCT username)"))
    )


def _slot_bucket_sql(slot_sql: str) -> str:
    return f"floor(({slot_sql}) / {SLOTS_PER_BUCKET})"


def _merge_adjacent_runs(
    runs: DataFrame, stretch: str, max_gap_seconds: int
) -> DataFrame:
    """Merge runs at most ``max_gap_seconds`` apart within each course and time bucket (``stretch``)."""
    over_clause = "OVER (PARTITION BY course, stretch ORDER BY started_at)"
    return (
        runs.withColumn("stretch", F.expr(stretch))
        .withColumn("gap", F.expr(f"bigint(started_at - lag(ended_at) {over_clause})"))
        .withColumn("burst", F.expr(f"count_if(gap > {max_gap_seconds}) {over_clause}"))
        .groupBy("course", "stretch", "burst")
        .agg(*merge_partial_aggregates(_RUN_AGGREGATES))
    )
