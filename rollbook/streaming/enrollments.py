"""Streaming enrollment metrics computed from export rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.enrollment import (
    AUDIENCE,
    IS_COMPLETED,
    IS_EXTERNAL,
    IS_IN_PROGRESS,
    has_activity_after_cutover,
)
from rollbook.functions.sql import aliased_columns
from rollbook.functions.times import truncate_to_month
from rollbook.functions.totals import sum_columns
from rollbook.operators.cleaning import enrich_company, cast_cells
from rollbook.operators.cohorts import summarize_cohorts, explode_own_and_all_cohorts
from rollbook.operators.companies import company_scope
from rollbook.operators.ordering import top_k
from rollbook.sources.running import MergeFn, WriteFn
from rollbook.streaming.job import StreamJob


class MonthlyActivity(StreamJob):
    """Count enrollments and completions by audience and month.

    State size is bounded by the number of months.
    """

    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events_expr = f"""stack(2, enrollment_date, 1, int({IS_IN_PROGRESS}), 0,
                              IF({IS_COMPLETED}, completion_date, NULL), 0, 0, 1)
                     AS (time, enrollments, in_progress, completions)"""
        return (
            cast_cells(stream_df, self.settings)
            .selectExpr("is_internal", events_expr)
            .filter("time IS NOT NULL")
            .groupBy(
                aliased_columns(
                    audience=AUDIENCE, month_start=truncate_to_month("time")
                )
            )
            .agg(*sum_columns("enrollments", "in_progress", "completions"))
        )

    def store(self, batch_df: DataFrame, write: WriteFn) -> None:
        write("series", batch_df)

    def result(self) -> DataFrame:
        return self.tables.read("series")


class CohortKpis(StreamJob):
    """Count users and enrollments per cohort.

    When a user returns, all their earlier rows move to the active cohort, so each batch retracts
    its users' previous contributions and adds their current ones. Per-user totals live in the
    state store, where a batch touches only its own users. The batch receives their updated totals
    along with its own input rows, and subtracts the rows to recover the previous totals.
    """

    output_mode = "update"

    _ROW_COUNTS = ("total", "completed", "external_rows")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        rows_df = cast_cells(stream_df, self.settings).select(
            aliased_columns(
                username="username",
                visits=f"bigint({has_activity_after_cutover('last_access', self.settings)})",
                total="1L",
                completed=f"bigint({IS_COMPLETED})",
                external_rows=f"bigint({IS_EXTERNAL})",
            )
        )
        user_totals_df = rows_df.groupBy("username").agg(
            *sum_columns("visits", *self._ROW_COUNTS)
        )
        return user_totals_df.selectExpr("*", "true AS is_sum").union(
            rows_df.selectExpr("*", "false")
        )

    def store(self, batch_df: DataFrame, write: WriteFn) -> None:
        weighted_sums = {
            name: f"sum(factor * {name})" for name in ("visits", *self._ROW_COUNTS)
        }
        contributions_df = (
            batch_df.selectExpr(
                "*", "stack(2, 1, int(is_sum), -1, IF(is_sum, 1, -1)) (sign, factor)"
            )
            .groupBy("username", "sign")
            .agg(*aliased_columns(**weighted_sums))
            .filter("total > 0")
            .withColumn("is_active", F.col("visits") > 0)
        )
        deltas_df = explode_own_and_all_cohorts(contributions_df).selectExpr(
            "cohort",
            "sign * bigint(username IS NOT NULL) AS users",
            *(f"sign * {name} AS {name}" for name in self._ROW_COUNTS),
        )
        combined_df = self.tables.parts("totals", like=deltas_df).unionByName(deltas_df)
        total_exprs = {name: f"sum({name})" for name in ("users", *self._ROW_COUNTS)}
        write("totals", summarize_cohorts(combined_df, **total_exprs))

    def result(self) -> DataFrame:
        return self.tables.read("totals")


class RecentCompanies(StreamJob):
    """Track the top ``k`` companies by distinct users in a trailing time window.

    The window ends at the latest enrollment seen, so it only moves forward, and expired rows are
    never stored again.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        consumer_domains: DataFrame | None = None,
        k: int = 10,
        **options,
    ):
        super().__init__(spark, root, **options)
        self._consumer_domains = consumer_domains
        self._k = k

    def merges(self) -> dict[str, MergeFn]:
        return {"recent": lambda df: self._in_window(df, self.tables.read("anchor"))}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return cast_cells(stream_df, self.settings).select(
            "username", "company", "email", "is_internal", "enrollment_date"
        )

    def store(self, batch_df: DataFrame, write: WriteFn) -> None:
        dates_df = batch_df.select("enrollment_date")
        all_dates_df = self.tables.parts("anchor", like=dates_df).union(dates_df)
        anchor_df = write(
            "anchor",
            all_dates_df.agg(F.max("enrollment_date").alias("enrollment_date")),
        )
        scoped_df = company_scope(
            enrich_company(batch_df, self._consumer_domains, self.settings)
        )
        delta_df = write(
            "recent",
            self._in_window(scoped_df.withColumn("enrollments", F.lit(1)), anchor_df),
        )
        recent_df = (
            self.tables.parts("recent", like=delta_df)
            .union(delta_df)
            .filter(self._is_recent(anchor_df))
        )
        companies_df = recent_df.groupBy("company").agg(
            F.count_distinct("username").alias("users"),
            *sum_columns("enrollments"),
            F.to_date(F.max("enrollment_date")).alias("last_enrolled"),
        )
        top_companies_df = top_k(
            companies_df, [], [F.desc("users"), "company"], self._k
        )
        write("leaderboard", top_companies_df.select("rank", *companies_df.columns))

    def result(self) -> DataFrame:
        return self.tables.read("leaderboard")

    def _is_recent(self, anchor_df: DataFrame) -> Column:
        window_length = F.expr(f"INTERVAL {self.settings.recent_days} DAYS")
        return F.col("enrollment_date") >= anchor_df.scalar() - window_length

    def _in_window(self, df: DataFrame, anchor_df: DataFrame) -> DataFrame:
        return (
            df.filter(self._is_recent(anchor_df))
            .groupBy("company", "username", "enrollment_date")
            .agg(*sum_columns("enrollments"))
        )
