"""Company metrics for external learners, over all time and in trailing windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrollment import HAS_COMPANY, HAS_USER, IS_COMPLETED
from rollbook.functions.numbers import COMPLETION_RATE, ratio
from rollbook.functions.sql import aliased_columns, quoted, stack
from rollbook.settings import DEFAULT_SETTINGS, Settings

METRICS = ("users", "enrollments", "completions", "rate", "intensity")


def company_scope(rows: DataFrame) -> DataFrame:
    """Filter to external rows that have a company, setting ``company`` to the enriched name."""
    return rows.filter(HAS_COMPANY).withColumn("company", F.col("company_enriched"))


def with_window_flags(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply ``company_scope`` and add one flag per company window: ``inside_0``, ``inside_1``, ...

    Windows are anchored to the latest enrollment in the whole table, not the current time. If all
    enrollment dates are null, every window includes every row.
    """
    flag_exprs, start_exprs = {}, {}
    for i, (_, days) in enumerate(settings.company_windows):
        if days is None:
            flag_exprs[f"inside_{i}"] = "true"
        else:
            start_exprs[f"of_{i}"] = f"max(enrollment_date) - INTERVAL {days} DAYS"
            flag_exprs[f"inside_{i}"] = (
                f"ifnull(enrollment_date >= start.of_{i}, start.of_{i} IS NULL)"
            )
    window_starts = rows.agg(F.struct(*aliased_columns(**start_exprs))).scalar()
    return (
        company_scope(rows)
        .withColumn("start", window_starts)
        .select("*", *aliased_columns(**flag_exprs))
    )


def unpivot_windows_sql(settings: Settings, *names: str) -> str:
    """Return SQL that unpivots the ``<name>_<index>`` columns into one row per ``window_name``."""
    window_rows = (
        [quoted(window), *(f"{name}_{i}" for name in names)]
        for i, window in enumerate(settings.window_names)
    )
    return stack(["window_name", *names], window_rows)


def trailing_window(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row for each company enrollment and each window that contains it."""
    return (
        with_window_flags(rows, settings)
        .selectExpr(
            unpivot_windows_sql(settings, "inside"),
            "row_id",
            "company",
            "enrollment_date",
        )
        .filter("inside")
        .drop("inside")
    )


def company_metrics(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``METRICS`` and ``last_enrolled`` for each company and window with enrollments.

    Intensity is enrollments per user. Windows are unpivoted only after aggregation, so they all
    share one shuffle by company and user, which also mitigates skew from large companies.
    """
    user_aggs = {"last_enrolled": "max(enrollment_date)"}
    company_aggs = {"last_enrolled": "max(last_enrolled)"}
    for i in range(len(settings.company_windows)):
        user_aggs[f"enrollments_{i}"] = f"count_if(inside_{i})"
        user_aggs[f"completions_{i}"] = f"count_if(inside_{i} AND {IS_COMPLETED})"
        company_aggs[f"users_{i}"] = f"count_if(enrollments_{i} > 0 AND {HAS_USER})"
        company_aggs[f"enrollments_{i}"] = f"sum(enrollments_{i})"
        company_aggs[f"completions_{i}"] = f"sum(completions_{i})"
    count_cols = ("users", "enrollments", "completions")
    rate_cols = aliased_columns(
        rate=COMPLETION_RATE, intensity=ratio("enrollments", "greatest(users, 1)", 1)
    )
    return (
        with_window_flags(rows, settings)
        .groupBy("company", "username")
        .agg(*aliased_columns(**user_aggs))
        .groupBy("company")
        .agg(*aliased_columns(**company_aggs))
        .selectExpr(
            "company", "last_enrolled", unpivot_windows_sql(settings, *count_cols)
        )
        .filter("enrollments > 0")
        .select("window_name", "company", *count_cols, *rate_cols, "last_enrolled")
    )
