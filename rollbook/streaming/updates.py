"""Streaming jobs for enrollment updates, which can arrive late, duplicated and out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.errors import MasterChangedError
from rollbook.functions.enrollment import (
    COHORT,
    HAS_PAIR,
    HAS_USER,
    IS_COMPLETED,
    IS_NEVER_STARTED,
    has_activity_after_cutover,
)
from rollbook.functions.sql import aliased_columns
from rollbook.functions.times import truncate_to_hour
from rollbook.functions.totals import sum_columns
from rollbook.operators.changes import ENROLLMENT_KEY, latest_updates
from rollbook.operators.cleaning import cast_cells
from rollbook.sources.origins import content_fingerprint, build_origin_id
from rollbook.sources.running import MergeFn, WriteFn
from rollbook.sources.scratch import materialize, write_table
from rollbook.sources.versions import HadoopDirectory, VersionStore
from rollbook.streaming.job import StreamJob, deduplicate_stream


class EnrollmentState(StreamJob):
    """Maintain the current state of each (user, course) pair from its latest exported update."""

    def merges(self) -> dict[str, MergeFn]:
        return {"state": latest_updates}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return cast_cells(stream_df, self.settings).select(
            *ENROLLMENT_KEY,
            "update_id",
            "exported_at",
            "status",
            "progress",
            "completion_date",
        )

    def store(self, batch_df: DataFrame, write: WriteFn) -> None:
        write("state", latest_updates(batch_df))

    def result(self) -> DataFrame:
        return self.tables.read("state")


class CompletionNotices(StreamJob):
    """Log one notice per (user, course) completion not already recorded in the master data.

    Each notice says whether the enrollment existed in the master, and whether the user was
    ``new``, ``active`` or ``legacy`` there. ``master`` must contain typed rows. Its per-enrollment
    and per-user facts seed the state store in the first batch, so later batches touch only their
    own keys.

    The log is therefore tied to one master; resuming with another raises ``MasterChangedError``.
    ``fingerprint`` identifies the master. If omitted, it is computed from the content, which
    requires a scan.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        master: DataFrame,
        fingerprint: str | None = None,
        **options,
    ):
        super().__init__(spark, root, **options)
        # User-level facts are keyed by a null course.
        facts_df = master.filter(HAS_USER).selectExpr(
            "username",
            f"""stack(2, course, {IS_COMPLETED}, NULL,
                         NULL, NULL, {has_activity_after_cutover("last_access", self.settings)})
                AS (course, was_done, is_active)""",
        )
        origin_marker = f"_FROM-{build_origin_id(fingerprint or content_fingerprint(facts_df), self.settings)}"
        versions = VersionStore(spark, f"{root}/master")
        if versions.latest_number() < 0:
            with versions.publishing() as path:
                write_table(facts_df.distinct(), path)
                HadoopDirectory(spark, path).touch(origin_marker)
        if not HadoopDirectory(spark, versions.latest()).exists(origin_marker):
            raise MasterChangedError(
                f"{root} was started on another master; use a new folder"
            )
        self._facts = spark.readStream.schema(facts_df.schema).parquet(
            versions.latest()
        )

    def merges(self) -> dict[str, MergeFn]:
        return {"notices": lambda df: df}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        completions_df = cast_cells(stream_df, self.settings).filter(
            f"{HAS_PAIR} AND {IS_COMPLETED}"
        )
        lookup_keys_df = completions_df.selectExpr(
            "username", "explode(array(course, NULL)) AS course", "now() AS batch_time"
        )
        state_aggs = aliased_columns(
            was_done="max(was_done)",
            is_active="max(is_active)",
            is_new="min(batch_time) = max(batch_time)",
        )
        return (
            lookup_keys_df.unionByName(self._facts, allowMissingColumns=True)
            .groupBy(*ENROLLMENT_KEY)
            .agg(*state_aggs)
        )

    def store(self, batch_df: DataFrame, write: WriteFn) -> None:
        updated_df = materialize(batch_df.filter("is_new IS NOT NULL"))
        users_df = updated_df.filter("course IS NULL").selectExpr(
            "username", f"IF(is_active IS NULL, 'new', {COHORT}) AS user_was"
        )
        notices_df = (
            updated_df.filter("course IS NOT NULL AND is_new AND was_done IS NOT TRUE")
            .join(users_df, "username")
            .selectExpr(
                *ENROLLMENT_KEY, "was_done IS NOT NULL AS was_enrolled", "user_was"
            )
        )
        write("notices", notices_df)

    def result(self) -> DataFrame:
        return self.tables.read("notices")


class UpdateMonitor(StreamJob):
    """Count distinct updates per export hour: total, over a day late, keyless and never started.

    An update can be redelivered at any time, so the state store retains every update ID.
    """

    output_mode = "update"

    def merges(self) -> dict[str, MergeFn]:
        return {"hours": self._per_hour}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        metric_cols = aliased_columns(
            hour_start=truncate_to_hour("exported_at"),
            late="int(received_at > exported_at + INTERVAL 24 HOURS)",
            keyless=f"int(NOT {HAS_PAIR})",
            zero_progress=f"IF({IS_NEVER_STARTED}, 1, 0)",
        )
        return deduplicate_stream(
            cast_cells(stream_df, self.settings).select("update_id", *metric_cols)
        )

    def store(self, batch_df: DataFrame, write: WriteFn) -> None:
        write("hours", self._per_hour(batch_df.withColumn("updates", F.lit(1))))

    def result(self) -> DataFrame:
        return self.tables.read("hours")

    @staticmethod
    def _per_hour(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            *sum_columns("updates", "late", "keyless", "zero_progress")
        )
