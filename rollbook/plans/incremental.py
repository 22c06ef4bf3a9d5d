"""Incrementally maintain all-time company metrics from daily update batches."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.enrollment import HAS_COMPANY, HAS_PAIR, IS_COMPLETED
from rollbook.functions.totals import sum_columns
from rollbook.operators.changes import (
    ENROLLMENT_KEY,
    VERSION_COLUMNS,
    daily_update_digests,
    filter_by_received_date,
    compute_validity_ranges,
)
from rollbook.operators.skew import lookup_join
from rollbook.sources.running import IncrementalTableStore
from rollbook.sources.scratch import materialize, new_scratch_path, run_concurrently
from rollbook.sources.versions import HadoopDirectory

_COUNT_COLUMNS = ("enrollments", "completions")


class IncrementalCompanyMetrics:
    """User, enrollment and completion counts per company, stored under ``root``.

    Distinct user counts cannot be updated from totals alone, so a ledger tracks each (user, course)
    pair's contribution to a company. Each day's updates retract the entries they supersede, and
    the deltas are written as that day's batch. Updates that are no newer than the ledger are
    ignored, so days can be replayed or arrive out of order.
    """

    def __init__(self, spark: SparkSession, root: str):
        merge_functions = {"ledger": _compact_ledger, "companies": _sum_company_deltas}
        self._tables = IncrementalTableStore(
            spark, root, merge_functions, compact_every=30
        )
        self._applied = HadoopDirectory(spark, f"{root}/applied")

    def start_from(self, master_df: DataFrame) -> None:
        """Bootstrap the table from the master rows. No-op if it is already initialized."""
        if self._tables.last_batch() >= 0:
            return
        unversioned_df = master_df.filter(HAS_COMPANY).selectExpr(
            "*",
            "CAST(NULL AS timestamp_ntz) AS exported_at",
            "bigint(NULL) AS update_id",
        )
        with self._tables.batch(0) as write:
            ledger = write(
                "ledger", _compact_ledger(_build_ledger_entries(unversioned_df))
            )
            user_count = F.count_distinct("username").alias("users")
            write(
                "companies",
                ledger.groupBy("company").agg(
                    user_count, *sum_columns(*_COUNT_COLUMNS)
                ),
            )

    def apply(self, updates: DataFrame) -> list[date]:
        """Write one batch per arrival date in chronological order, and return the dates processed.

        ``updates`` must already be typed and enriched by ``enrich_company``. A day is skipped if
        exactly the same updates were already applied. The ledger is scanned once regardless of how
        many days are pending, and the scan is filtered to the affected users.
        """
        applied_markers = set(self._applied.names())
        markers = {
            day: f"{day}_{digest}"
            for day, digest in daily_update_digests(updates).items()
        }
        pending_days = sorted(
            day for day, marker in markers.items() if marker not in applied_markers
        )
        if not pending_days:
            return []
        incoming = materialize(
            _build_ledger_entries(
                filter_by_received_date(updates, pending_days).filter(HAS_PAIR),
                "received_at",
            )
        )
        ledger = self._tables.parts("ledger", like=incoming.drop("received_at"))
        affected_users = incoming.select("username").distinct()
        existing = materialize(
            _compact_ledger(
                lookup_join(
                    ledger, affected_users, ["username"], salt="course, company"
                )
            )
        )
        ledger_deltas = _partition_by_day(_compute_ledger_deltas(existing, incoming))
        company_deltas = _partition_by_day(
            _compute_company_deltas(existing, ledger_deltas)
        )
        for day in pending_days:
            with self._tables.batch(self._tables.last_batch() + 1) as write:
                run_concurrently(
                    partial(
                        write,
                        "ledger",
                        ledger_deltas.filter(ledger_deltas.day == day).drop("day"),
                    ),
                    partial(
                        write,
                        "companies",
                        company_deltas.filter(company_deltas.day == day).drop("day"),
                    ),
                )
            self._applied.touch(markers[day])
        return pending_days

    def read(self) -> DataFrame:
        """Return the company metrics as of the last committed batch."""
        return self._tables.read("companies")


def _build_ledger_entries(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build ledger entries. Out-of-scope rows get a null company but still supersede older entries."""
    return df.selectExpr(
        *ENROLLMENT_KEY,
        f"IF({HAS_COMPANY}, company_enriched, NULL) AS company",
        *VERSION_COLUMNS,
        "1L AS enrollments",
        f"bigint({IS_COMPLETED}) AS completions",
        *extra_columns,
    )


def _compact_ledger(ledger: DataFrame) -> DataFrame:
    return (
        ledger.groupBy(*ENROLLMENT_KEY, "company", *VERSION_COLUMNS)
        .agg(*sum_columns(*_COUNT_COLUMNS))
        .filter("enrollments > 0")
    )


def _sum_company_deltas(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy("company")
        .agg(*sum_columns("users", *_COUNT_COLUMNS))
        .filter("enrollments > 0")
    )


def _compute_ledger_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Emit each entry on the ``day`` it takes effect, and a retraction on the day it is superseded."""
    return (
        compute_validity_ranges(existing, incoming, salt="company")
        .selectExpr(
            *existing.columns, "stack(2, from_day, 1, until_day, -1) AS (day, sign)"
        )
        .filter("day IS NOT NULL")
        .withColumns({name: F.col(name) * F.col("sign") for name in _COUNT_COLUMNS})
        .drop("sign")
    )


def _compute_company_deltas(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute daily company deltas from ledger changes and the same users' existing entries."""
    running_enrollments = F.sum("enrollments").over(
        Window.partitionBy("company", "username").orderBy("day")
    )
    user_delta_sql = (
        "IF(username IS NULL, 0, int(held > 0) - int(held - enrollments > 0))"
    )
    return (
        existing.unionByName(changes, allowMissingColumns=True)
        .filter("company IS NOT NULL")
        .groupBy("company", "username", "day")
        .agg(*sum_columns(*_COUNT_COLUMNS))
        .withColumn("held", running_enrollments)
        .filter("day IS NOT NULL")
        .groupBy("company", "day")
        .agg(F.expr(f"sum({user_delta_sql}) AS users"), *sum_columns(*_COUNT_COLUMNS))
    )


def _partition_by_day(changes: DataFrame) -> DataFrame:
    """Materialize changes partitioned by day, so single-day reads can use partition pruning."""
    path = new_scratch_path(changes.sparkSession, "daily-changes")
    changes.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return changes.sparkSession.read.schema(changes.schema).parquet(path)
