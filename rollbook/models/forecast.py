"""Monthly enrollment forecasts per course."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.enrollment import HAS_COURSE
from rollbook.functions.sql import aliased_columns
from rollbook.functions.times import start_of_day, truncate_to_month
from rollbook.sources.scratch import materialize

# A course's share of demand changes slowly; the demand level is estimated from recent weeks.
SHARE_HALF_LIFE_DAYS = 270
LEVEL_DAYS = 91

# Lower bound on course age, so that a first enrollment is not mistaken for high demand.
MIN_KNOWN_DAYS = 60

# Cap daily counts at this multiple of the course's 90th percentile, plus slack for tiny courses.
SPIKE_FACTOR, SPIKE_SLACK = 2, 2


def forecast_enrollments(
    df: DataFrame, first_month: date, months: int = 3
) -> DataFrame:
    """Return the monthly ``forecast`` and ``actual`` from ``first_month`` for existing courses.

    The forecast is the platform's recent daily demand times the course's long-run share of it,
    which is far more stable than the course's own last month. Bulk enrollment spikes are capped
    first. Groups hold one row per day, so their size is bounded by the date range.
    """
    start = truncate_to_month(start_of_day(first_month))
    by_day = df.filter(HAS_COURSE).groupBy(
        "course", *aliased_columns(day="date(enrollment_date)")
    )
    daily = materialize(by_day.count()).withColumn(
        "age", F.expr(f"datediff({start}, day) - 1")
    )

    daily_p90 = "percentile(count, 0.9) OVER (PARTITION BY course, age div 365)"
    # Normalize by exposure, since a new course covers only part of the decay-weighted history.
    exposure = (
        f"1 - pow(0.5, greatest(max(age), {MIN_KNOWN_DAYS}) / {SHARE_HALF_LIFE_DAYS})"
    )
    history_aggs = aliased_columns(
        weight=f"sum(usual * pow(0.5, age / {SHARE_HALF_LIFE_DAYS})) / ({exposure})",
        recent=f"sum(IF(age < {LEVEL_DAYS}, usual, 0))",
        known_days="max(age) + 1",
    )
    courses = materialize(
        daily.filter("age >= 0")
        .withColumn(
            "usual",
            F.expr(f"least(count, {daily_p90} * {SPIKE_FACTOR} + {SPIKE_SLACK})"),
        )
        .groupBy("course")
        .agg(*history_aggs)
    )
    daily_demand = f"sum(recent) / least(max(known_days), {LEVEL_DAYS})"
    demand_per_weight = courses.selectExpr(
        f"ifnull(try_divide({daily_demand}, sum(weight)), 0)"
    ).scalar()
    # Forecast the Poisson median, which minimizes the expected absolute error.
    median = "double(floor(per_weight * weight * day(last_day(month_start)) + 1 / 3))"
    actuals = (
        daily.filter("age < 0")
        .groupBy("course", *aliased_columns(month_start=truncate_to_month("day")))
        .agg(*aliased_columns(actual="sum(count)"))
    )
    return (
        courses.withColumn("ahead", F.expr(f"explode(sequence(0, {months - 1}))"))
        .withColumn("month_start", F.expr(f"add_months({start}, ahead)"))
        .withColumn("per_weight", demand_per_weight)
        .selectExpr("course", "month_start", f"{median} AS forecast")
        .join(actuals, ["course", "month_start"], "left")
        .fillna(0)
    )
