"""Change data capture for enrollments: deduplication, upserts and validity history.

An update is a full export row with an ``update_id`` and an ``exported_at`` timestamp. Its key is
``(username, course)``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.cells import strip_whitespace
from rollbook.functions.enrollment import HAS_PAIR, IS_COMPLETED
from rollbook.functions.times import start_of_day
from rollbook.functions.totals import aggregate_rows, row_count
from rollbook.operators.skew import file_block_salt, lookup_join, split_by_bloom_filter
from rollbook.schema import EXPORT_COLUMNS
from rollbook.sources.scratch import materialize, store

ENROLLMENT_KEY = ("username", "course")
VERSION_COLUMNS = ("exported_at", "update_id")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per key by ``exported_at``, breaking ties by highest id."""
    value_cols = [name for name in updates.columns if name not in ENROLLMENT_KEY]
    return (
        updates.filter(HAS_PAIR)
        .groupBy(*ENROLLMENT_KEY)
        .agg(
            F.max_by(F.struct(*value_cols), F.struct(*VERSION_COLUMNS)).alias("latest")
        )
        .select(*ENROLLMENT_KEY, "latest.*")
    )


def daily_update_digests(updates: DataFrame) -> dict[date, str]:
    """Map each received date to a digest of that day's update ids."""
    digest = F.expr("count(*) || '_' || sum(CAST(xxhash64(update_id) AS decimal(28)))")
    return dict(updates.groupBy(F.expr("date(received_at)")).agg(digest).collect())


def filter_by_received_date(updates: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the updates received on the given days. Predicate pushdown skips earlier files."""
    recent = updates.filter(
        f"received_at >= {start_of_day(min(days, default=date.max))}"
    )
    return recent.filter(F.expr("date(received_at)").isin(list(days)))


def compute_validity_ranges(
    snapshot: DataFrame, updates: DataFrame, salt: str
) -> DataFrame:
    """Return every end-of-day row version with its validity range, applying updates day by day.

    A row is valid from ``from_day`` (inclusive) to ``until_day`` (exclusive); null means unbounded.
    ``snapshot`` is the table before the updates. Its rows have a null version unless they came from
    earlier updates. An update is applied only if it is the latest for its key so far, and it then
    expires all existing rows for that key.
    """
    value_cols = [
        name
        for name in updates.columns
        if name in snapshot.columns and name not in ENROLLMENT_KEY
    ]
    key_window = Window.partitionBy(*ENROLLMENT_KEY).orderBy("from_day")
    version = F.struct(*VERSION_COLUMNS)
    max_prior_version = F.max(version).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    existing_versions = snapshot.filter("update_id IS NOT NULL").select(
        *ENROLLMENT_KEY, *VERSION_COLUMNS
    )
    applied_updates = materialize(
        updates.filter(HAS_PAIR)
        .selectExpr(*ENROLLMENT_KEY, *value_cols, "date(received_at) AS from_day")
        .unionByName(existing_versions, allowMissingColumns=True)
        .groupBy(*ENROLLMENT_KEY, "from_day")
        .agg(F.max_by(F.struct(*value_cols), version).alias("latest"))
        .select(*ENROLLMENT_KEY, "from_day", "latest.*")
        .withColumn("is_overtaken", version <= max_prior_version)
        .filter("from_day IS NOT NULL AND is_overtaken IS NOT TRUE")
        .withColumn("until_day", F.lead("from_day").over(key_window))
    )
    end_dates = materialize(
        applied_updates.groupBy(*ENROLLMENT_KEY).agg(
            F.min("from_day").alias("until_day")
        )
    )
    snapshot_ranges = lookup_join(snapshot, end_dates, ENROLLMENT_KEY, salt, how="left")
    return snapshot_ranges.unionByName(applied_updates, allowMissingColumns=True)


def to_merged_schema(master: DataFrame) -> DataFrame:
    """Project master rows to the ``merge_updates`` schema, with no updates applied."""
    return master.selectExpr(
        "'master' AS origin",
        "row_id AS source_id",
        "0L AS replaced",
        *EXPORT_COLUMNS,
        "CAST(NULL AS timestamp_ntz) AS exported_at",
    )


def merge_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each key, replacing all existing rows with that key.

    ``target`` is the output of ``to_merged_schema`` or of a previous call. Its updates are compared
    with the new ones by version and retain their count of ``replaced`` master rows, so the merge is
    idempotent and independent of batch order.

    Master rows that a Bloom filter rules out pass through without a shuffle. The rest are reduced
    to counts per key and combined with the updates. Rows for the few false positives are then
    restored from the master.
    """
    value_cols = [name for name in EXPORT_COLUMNS if name not in ENROLLMENT_KEY]
    payload = F.struct(*VERSION_COLUMNS, *value_cols).alias("offer")
    existing_updates = target.filter("origin = 'update'").withColumnRenamed(
        "source_id", "update_id"
    )
    all_updates = existing_updates.select(
        *ENROLLMENT_KEY, payload, "replaced"
    ).unionByName(
        updates.filter(HAS_PAIR).select(*ENROLLMENT_KEY, payload),
        allowMissingColumns=True,
    )
    master = target.filter("origin = 'master'")
    possible_matches, unmatched = split_by_bloom_filter(
        master, all_updates, ENROLLMENT_KEY
    )
    match_counts = possible_matches.groupBy(*ENROLLMENT_KEY).agg(
        F.count("*").alias("replaced")
    )
    latest_by_key = store(
        all_updates.unionByName(match_counts, allowMissingColumns=True)
        .groupBy(*ENROLLMENT_KEY)
        .agg(F.max("offer").alias("winner"), F.sum("replaced").alias("replaced")),
        "pairs",
    )
    false_positives = latest_by_key.filter("winner IS NULL").select(*ENROLLMENT_KEY)
    unchanged = unmatched.unionByName(
        lookup_join(
            master, false_positives, ENROLLMENT_KEY, file_block_salt("source_id")
        )
    )
    upserts = latest_by_key.filter("winner IS NOT NULL").selectExpr(
        "'update' AS origin",
        "winner.update_id AS source_id",
        "ifnull(replaced, 0) AS replaced",
        *ENROLLMENT_KEY,
        "winner.*",
    )
    return unchanged.select(*target.columns).union(upserts.select(*target.columns))


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from typed updates, with one row per key and run of equal status.

    Updates with the same key and export time are deduplicated by highest id. Runs are first
    computed within each day. Only a day's first and last runs can extend into another day, so only
    those are merged across days, which avoids sorting all rows of a hot key.
    """
    status_events = (
        updates.filter(HAS_PAIR)
        .groupBy(*ENROLLMENT_KEY, F.col("exported_at").alias("valid_from"))
        .agg(F.max_by("status", "update_id").alias("status"))
        .selectExpr(
            "*",
            "to_date(valid_from) AS stretch",
            "CAST(NULL AS timestamp_ntz) AS valid_to",
            "1L AS n_updates",
        )
    )
    interior_run_day = F.expr(
        "CASE WHEN run > 1 AND valid_to IS NOT NULL THEN stretch END"
    )
    daily_runs = _merge_adjacent_ranges(status_events).withColumn(
        "stretch", interior_run_day
    )
    return _merge_adjacent_ranges(daily_runs).select(
        *ENROLLMENT_KEY, "valid_from", "valid_to", "status", "n_updates"
    )


def _merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    """Merge adjacent ranges with the same status within each key and ``stretch`` partition.

    Each open range is first closed at the start of the next one.
    """
    window = Window.partitionBy(*ENROLLMENT_KEY, "stretch").orderBy("valid_from")
    prev_open_status = F.lag(F.expr("IF(valid_to IS NULL, status, NULL)")).over(window)
    return (
        ranges.withColumn("starts_run", ~F.equal_null("status", prev_open_status))
        .withColumns(
            {
                "run": F.count_if("starts_run").over(window),
                "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            }
        )
        .groupBy(*ENROLLMENT_KEY, "stretch", "run", "status")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("n_updates").alias("n_updates"),
        )
    )


def diff_exports(records: DataFrame, is_new: str) -> DataFrame:
    """Return the keys added, removed or changed between each report's old and new export.

    ``records`` contains both exports, and the SQL predicate ``is_new`` identifies the new one.
    """
    counts = {
        "old_rows": row_count("NOT is_new"),
        "new_rows": row_count("is_new"),
        "old_completed": row_count("NOT is_new", IS_COMPLETED),
        "new_completed": row_count("is_new", IS_COMPLETED),
    }
    change_type = F.expr(
        """CASE WHEN old_rows = 0 THEN 'added'
                WHEN new_rows = 0 THEN 'removed'
                WHEN old_rows != new_rows OR old_completed != new_completed THEN 'changed' END"""
    )
    return (
        records.filter(HAS_PAIR)
        .withColumns(
            {"is_new": F.expr(is_new), "status": F.expr(strip_whitespace("status"))}
        )
        .groupBy("report_id", *ENROLLMENT_KEY)
        .agg(*aggregate_rows(counts))
        .select("report_id", *ENROLLMENT_KEY, change_type.alias("change"), *counts)
        .filter(F.isnotnull("change"))
    )
