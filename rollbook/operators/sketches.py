"""Approximate aggregations using bounded-size sketches, for previews where exact counts are too slow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrollment import COMPLETION_SECONDS, HAS_USER, IS_COMPLETED
from rollbook.functions.sql import aliased_columns
from rollbook.functions.times import truncate_to_month
from rollbook.operators.companies import (
    unpivot_windows_sql,
    company_scope,
    with_window_flags,
)
from rollbook.operators.courses import DURATION_QUANTILES
from rollbook.operators.rules import with_role
from rollbook.settings import DEFAULT_SETTINGS, Settings

# Distinct-user sketches have 2**14 entries, giving a standard error of about 0.8%.
LOG_SKETCH_SIZE = 14

# Number of per-task sketches in each intermediate merge, which keeps the final merge small.
SKETCHES_PER_MERGE = 512


def approx_company_users(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count enrollments and estimate distinct users per company and window in a single shuffle.

    A theta sketch keeps the smallest username hashes. It is exact for small companies, and its
    estimate is unaffected by row order or duplicates.
    """
    metric_exprs = {}
    for i in range(len(settings.company_windows)):
        sketch = f"theta_sketch_agg(IF(inside_{i}, username, NULL), {LOG_SKETCH_SIZE})"
        metric_exprs[f"enrollments_{i}"] = f"count_if(inside_{i})"
        metric_exprs[f"users_estimate_{i}"] = f"theta_sketch_estimate({sketch})"
    return (
        with_window_flags(df, settings)
        .groupBy("company")
        .agg(*aliased_columns(**metric_exprs))
        .selectExpr(
            "company", unpivot_windows_sql(settings, "enrollments", "users_estimate")
        )
        .filter("enrollments > 0")
        .select("window_name", "company", "enrollments", "users_estimate")
    )


def monthly_reach_summaries(df: DataFrame) -> DataFrame:
    """Return the enrollment count and a HyperLogLog sketch of users for each branch and month."""
    metrics = aliased_columns(
        enrollments="count(*)", users=f"hll_sketch_agg(username, {LOG_SKETCH_SIZE})"
    )
    return (
        df.filter(f"{HAS_USER} AND enrollment_date IS NOT NULL")
        .groupBy(
            "branch", *aliased_columns(month_start=truncate_to_month("enrollment_date"))
        )
        .agg(*metrics)
    )


def rolling_reach(summaries_df: DataFrame, months: int = 12) -> DataFrame:
    """Compute enrollments and estimated users over the trailing ``months`` for each input month."""
    metrics = aliased_columns(
        enrollments="sum(enrollments)",
        users_estimate="hll_sketch_estimate(hll_union_agg(users))",
        is_stored="min(age) = 0",
    )
    return (
        summaries_df.withColumn("age", F.expr(f"explode(sequence(0, {months - 1}))"))
        .groupBy("branch", *aliased_columns(month_start="add_months(month_start, age)"))
        .agg(*metrics)
        .filter("is_stored")
        .drop("is_stored")
    )


def approx_completion_times(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate median and tail completion times per company, with rank error at most ``1 / accuracy``."""
    probabilities = [float(q) for q in DURATION_QUANTILES.values()]
    quantiles = F.percentile_approx("seconds", probabilities, accuracy)
    return (
        company_scope(df.filter(IS_COMPLETED))
        .withColumn("seconds", F.expr(COMPLETION_SECONDS))
        .groupBy("company")
        .agg(
            F.count("seconds").alias("n_durations"),
            *(
                F.get(quantiles, i).alias(name)
                for i, name in enumerate(DURATION_QUANTILES)
            ),
        )
        .filter("n_durations > 0")
    )


def approx_frequent_titles(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS, min_share: float = 0.01
) -> DataFrame:
    """Return job titles found on at least ``min_share`` of rows with a title, and their role family.

    Each task tracks a fixed number of titles, enough to keep the error under a tenth of
    ``min_share``. The filter threshold is below ``min_share`` by more than that error, so there
    are no false negatives.
    """
    max_results = int(2 / min_share)
    max_items_tracked = int(50 / min_share)
    return (
        df.filter("job_title != ''")
        .withColumn("tasks", F.expr(f"spark_partition_id() div {SKETCHES_PER_MERGE}"))
        .groupBy("tasks")
        .agg(
            *aliased_columns(
                n="count(*)",
                sketch=f"approx_top_k_accumulate(lower(job_title), {max_items_tracked})",
            )
        )
        .agg(
            *aliased_columns(
                titled="sum(n)",
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
            )
        )
        .withColumn("top", F.expr(f"approx_top_k_estimate(sketch, {max_results})"))
        .selectExpr("titled", "inline(top) AS (title, rows_estimate)")
        .filter(f"rows_estimate >= titled * {0.75 * min_share}D")
        .drop("titled")
        .transform(with_role, "title", settings)
    )
