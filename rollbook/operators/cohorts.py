"""Assign users to the active or legacy cohort, and aggregate per cohort and overall.

A user is active if any of their rows has a ``last_access`` after the cutover. All other users, and
rows without a user, are legacy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrollment import COHORT, has_activity_after_cutover
from rollbook.functions.sql import create_values_df, aliased_columns, quoted
from rollbook.functions.totals import (
    Aggregates,
    merge_partial_aggregates,
    aggregate_rows,
    max_of,
)
from rollbook.operators.skew import (
    SALT_COLUMN,
    file_block_salt,
    with_salt,
    salted_totals,
)
from rollbook.settings import DEFAULT_SETTINGS, Settings

COHORTS = ("active", "legacy", "all")
AUDIENCES = ("internal", "external", "all")


def _active_users(rows: DataFrame, settings: Settings) -> DataFrame:
    aggregates = {
        "is_active": max_of(has_activity_after_cutover("last_access", settings))
    }
    return salted_totals(
        with_salt(rows, file_block_salt()), ["username"], aggregates
    ).filter("is_active")


def flag_active(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add the ``is_active`` column unless it already exists."""
    if "is_active" in rows.columns:
        return rows
    return (
        with_salt(rows, file_block_salt())
        .join(_active_users(rows, settings), ["username", SALT_COLUMN], "left")
        .withColumn("is_active", F.isnotnull("is_active"))
        .drop(SALT_COLUMN)
    )


def aggregate_by_cohort(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Aggregates,
    activity_source: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate by ``cohort`` and ``group_cols``, counting each row in its cohort and in ``all``.

    Activity depends on all of a user's rows. If ``df`` is a subset of a table and lacks
    ``is_active``, pass the full table or its persisted ``aggregate_user_totals`` output as
    ``activity_source``.
    """
    partials = aggregate_by_activity(
        df, group_cols, aggregates, activity_source, settings
    )
    return (
        explode_own_and_all_cohorts(partials)
        .groupBy("cohort", *group_cols)
        .agg(*merge_partial_aggregates(aggregates))
    )


def aggregate_by_activity(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Aggregates,
    activity_source: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return partial aggregates by ``is_active`` and ``group_cols``, possibly several per group.

    Rows with activity after the cutover need no lookup and are pre-aggregated before any shuffle.
    Only the aggregates of the remaining rows are joined to the active users.
    """
    if "is_active" in df.columns:
        return df.groupBy("is_active", *group_cols).agg(*aggregate_rows(aggregates))
    source_df = df if activity_source is None else activity_source
    lookup_keys = {
        key: F.expr(f"IF(_evident, NULL, {key})") for key in ("username", SALT_COLUMN)
    }
    if "is_active" in source_df.columns:
        # With a constant salt, a shared login aggregates to one row per ``group_cols`` group.
        salt = "0"
        active_users = with_salt(
            source_df.filter("is_active").select("username", "is_active"), "0"
        )
    else:
        salt = file_block_salt()
        active_users = _active_users(source_df, settings)
    return (
        with_salt(df, salt)
        .withColumn(
            "_evident", F.expr(has_activity_after_cutover("last_access", settings))
        )
        .withColumns(lookup_keys)
        .groupBy("_evident", "username", SALT_COLUMN, *group_cols)
        .agg(*aggregate_rows(aggregates))
        .withColumn(
            SALT_COLUMN,
            F.nvl2("username", SALT_COLUMN, F.hash("_evident", *group_cols)),
        )
        .join(active_users, ["username", SALT_COLUMN], "left")
        .withColumn("is_active", F.ifnull("is_active", "_evident"))
    )


def explode_own_and_all_cohorts(table: DataFrame) -> DataFrame:
    """Explode each row into two: one for its own ``cohort`` and one for ``all``."""
    return table.withColumn("cohort", F.expr(f"explode(array({COHORT}, 'all'))"))


def explode_every_cohort(table: DataFrame) -> DataFrame:
    """Explode each row into one row per ``cohort``."""
    return table.withColumn("cohort", F.expr(f"explode(array({quoted(*COHORTS)}))"))


def summarize_cohorts(table: DataFrame, **measures: str) -> DataFrame:
    """Aggregate a table by ``cohort`` into exactly three rows, with zeros for an empty cohort.

    Each cohort is padded with one row of nulls, which the SQL ``measures`` must ignore.
    """
    return (
        table.unionByName(
            create_values_df(table.sparkSession, "cohort", COHORTS),
            allowMissingColumns=True,
        )
        .groupBy("cohort")
        .agg(*aliased_columns(**measures))
        .fillna(0)
    )


def segment(
    rows: DataFrame,
    audience: str = "all",
    cohort: str = "all",
    status: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Filter rows by audience, cohort and, optionally, exact status."""
    if audience not in AUDIENCES:
        raise ValueError(f"audience must be one of {AUDIENCES}, not {audience!r}")
    if cohort not in COHORTS:
        raise ValueError(f"cohort must be one of {COHORTS}, not {cohort!r}")
    filtered = rows
    if cohort != "all":
        filtered = flag_active(rows, settings).filter(
            F.col("is_active") == (cohort == "active")
        )
    if audience != "all":
        filtered = filtered.filter(F.col("is_internal") == (audience == "internal"))
    if status is not None:
        filtered = filtered.filter(F.col("status") == status)
    return filtered
