"""Upsert updates into the master table to avoid a full re-export."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.functions.enrollment import HAS_PAIR
from rollbook.operators.changes import to_merged_schema, merge_updates
from rollbook.operators.cleaning import conform_schema, nullify_missing_tokens
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.origins import content_fingerprint, build_origin_id
from rollbook.sources.scratch import run_concurrently, write_table
from rollbook.sources.versions import HadoopDirectory, VersionStore


class MergeResult(NamedTuple):
    """The merged ``rows`` and all updates ``rejected`` so far for a missing username or course."""

    rows: DataFrame
    rejected: DataFrame


class MergedMaster:
    """A master table with updates merged in, versioned under ``root``.

    Each version records the master and settings it was derived from. If either has changed, the
    stored versions are ignored and merging restarts from the master. ``master_id`` identifies the
    master; if omitted, a content fingerprint is used, which requires a scan.
    """

    def __init__(
        self,
        master: DataFrame,
        root: str,
        settings: Settings = DEFAULT_SETTINGS,
        master_id: str | None = None,
    ):
        self._master = master
        self._settings = settings
        self._spark = master.sparkSession
        self._mark = f"_FROM-{build_origin_id(master_id or content_fingerprint(master), settings)}"
        self.versions = VersionStore(self._spark, root)

    def current(self) -> str | None:
        """Return the latest version's path if it was derived from this master, otherwise None."""
        _, path = next(self.versions.newest_first(), (None, None))
        return (
            path
            if path and HadoopDirectory(self._spark, path).exists(self._mark)
            else None
        )

    def rows(self) -> DataFrame:
        """Return the current state of the table."""
        if path := self.current():
            return self._spark.read.parquet(f"{path}/rows")
        return to_merged_schema(self.as_cells(self._master))

    def as_cells(self, raw_df: DataFrame) -> DataFrame:
        """Conform raw rows to the full export schema and replace missing-value tokens with null."""
        return nullify_missing_tokens(conform_schema(raw_df), self._settings).drop(
            "has_progress"
        )

    def write_next(self, updates: DataFrame, path: str) -> MergeResult:
        """Merge ``updates`` and write the result to the version being published at ``path``."""
        updates, current_df = self.as_cells(updates), self.rows()
        rejected_df = updates.filter(f"NOT {HAS_PAIR}")
        if previous_path := self.current():
            rejected_df = rejected_df.unionByName(
                self._spark.read.parquet(f"{previous_path}/rejected")
            )
        written_dfs = run_concurrently(
            lambda: write_table(merge_updates(current_df, updates), f"{path}/rows"),
            lambda: write_table(rejected_df.distinct(), f"{path}/rejected"),
        )
        HadoopDirectory(self._spark, path).touch(self._mark)
        return MergeResult(*written_dfs)


def upsert_enrollments(
    master: DataFrame,
    updates: DataFrame,
    root: str,
    settings: Settings = DEFAULT_SETTINGS,
    master_id: str | None = None,
) -> MergeResult:
    """Merge updates into the ``MergedMaster`` under ``root`` and publish its next version.

    The upsert is idempotent and atomic: reapplying the same updates has no effect, and an
    interrupted merge leaves the previous version in place.
    """
    merged_master = MergedMaster(master, root, settings, master_id)
    with merged_master.versions.publishing() as path:
        return merged_master.write_next(updates, path)
