"""OLAP cube of engagement metrics for every combination of dashboard filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrollment import (
    AUDIENCE,
    COHORT,
    HAS_USER,
    IS_COMPLETED,
    has_activity_after_cutover,
)
from rollbook.functions.sql import aliased_columns
from rollbook.functions.totals import (
    merge_partial_aggregates,
    aggregate_rows,
    row_count,
)
from rollbook.settings import DEFAULT_SETTINGS, Settings

# Each dimension's bit in the ``rolled_up`` grouping ID, set when that dimension is rolled up.
GROUPING_BITS = {"cohort": 8, "audience": 4, "branch": 2, "enrollment_year": 1}


def engagement_cube(
    enrollments_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count enrollments, completions and exact distinct users for every grouping set.

    The dimensions are listed in ``GROUPING_BITS``; a rolled-up dimension has the value ``*``. Rows
    are pre-aggregated to one per user and cell, so even a shared login has no more rows than the
    cube has cells. One of those rows is flagged as the user's first in each coarser cell. This
    makes distinct user counts additive, so only the finest-grained aggregates need rolling up.
    """
    measures = {"enrollments": row_count(), "completions": row_count(IS_COMPLETED)}
    dimensions = aliased_columns(
        audience=AUDIENCE,
        branch="branch",
        enrollment_year="ifnull(string(year(enrollment_date)), 'unknown')",
    )
    first_row_flags = _first_in_cell_conditions()
    user_count_sql = f"sum(array({', '.join(first_row_flags)})[rolled_up % {GROUPING_BITS['cohort']}])"
    return (
        enrollments_df.groupBy("username", *dimensions)
        .agg(
            *aggregate_rows(measures),
            *aliased_columns(
                visited=f"max({has_activity_after_cutover('last_access', settings)})"
            ),
        )
        .select("*", *aliased_columns(**first_row_flags))
        .withColumn("is_active", F.expr("max(visited) OVER (PARTITION BY username)"))
        .withColumn("cohort", F.expr(COHORT))
        .groupBy(*GROUPING_BITS)
        .agg(
            *merge_partial_aggregates(measures),
            *(F.count_if(name).alias(name) for name in first_row_flags),
        )
        .transform(_expand_grouping_sets)
        .groupBy("rolled_up", *GROUPING_BITS)
        .agg(
            *merge_partial_aggregates(measures), *aliased_columns(users=user_count_sql)
        )
    )


def _first_in_cell_conditions() -> dict[str, str]:
    """Build SQL predicates that flag a user's first row in each cell, ordered by ``rolled_up``.

    Each user belongs to one cohort, so only grouping sets that include the cohort need a predicate.
    Every subset of the other three dimensions is a prefix of one of their rotations, so three sorts
    cover all grouping sets.
    """
    dimensions = [name for name in GROUPING_BITS if name != "cohort"]
    conditions = {}
    for offset in range(len(dimensions)):
        order = dimensions[offset:] + dimensions[:offset]
        window = f"OVER (PARTITION BY username ORDER BY {', '.join(order)})"
        change_conditions = [
            f"{name} IS DISTINCT FROM lag({name}) {window}" for name in order
        ]
        for prefix_length in range(len(order) + 1):
            is_first_in_cell = " OR ".join(
                [f"row_number() {window} = 1", *change_conditions[:prefix_length]]
            )
            conditions[sum(GROUPING_BITS[name] for name in order[prefix_length:])] = (
                f"{HAS_USER} AND ({is_first_in_cell})"
            )
    return {
        f"first_{grouping_id}": conditions[grouping_id]
        for grouping_id in sorted(conditions)
    }


def _expand_grouping_sets(table: DataFrame) -> DataFrame:
    """Explode each row into one per grouping set, replacing rolled-up dimensions with ``*``."""
    grouping_ids = F.expr(f"explode(sequence(0, {sum(GROUPING_BITS.values())}))")
    return table.withColumn("rolled_up", grouping_ids).withColumns(
        {
            name: F.expr(f"IF(rolled_up & {bit} = 0, {name}, '*')")
            for name, bit in GROUPING_BITS.items()
        }
    )
