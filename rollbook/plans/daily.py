"""Daily job that upserts updates into the master and refreshes the metrics history and dashboard.

The output directory contains ``reports`` and ``merged``. Each version of ``merged`` holds the
master, the rejected updates and the history, so all three are committed atomically.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.changes import (
    daily_update_digests,
    to_merged_schema,
    filter_by_received_date,
    compute_validity_ranges,
)
from rollbook.operators.cleaning import enrich_company, cast_cells
from rollbook.operators.daily import daily_figures
from rollbook.operators.skew import file_block_salt
from rollbook.plans.dashboard import publish_dashboard
from rollbook.plans.upsert import MergedMaster
from rollbook.schema import EXPORT_COLUMNS
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.scratch import run_concurrently, write_table

# Offset update row ids so they sort after all master rows, as if appended to the master file.
_ROW_ID_EXPR = f"IF(origin = 'master', source_id, source_id + {2**62}) AS row_id"

_HISTORY_SCHEMA = """run_day date, total_rows long, users long, active_users long, legacy_users long,
              completed long, external_rows long, zero_progress_rows long, companies long,
              week_enrollments long, week_completions long, week_logins long"""


def update_dashboard(
    master_df: DataFrame,
    updates_df: DataFrame,
    output_dir: str,
    consumer_domains: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    stamp: str | None = None,
) -> DataFrame:
    """Apply new updates, publish the latest day's reports, and return the metrics history.

    ``updates_df`` is the full feed since the master was exported. The history holds the headline
    metrics as of the end of each day that received updates. If late updates arrive for a day
    before the last applied one, the history is recomputed from that day onward.
    """
    spark, settings = master_df.sparkSession, settings.pinned()
    merged_master = MergedMaster(master_df, f"{output_dir}/merged", settings, stamp)
    previous_path = merged_master.current()
    applied_digests = (
        dict(spark.read.parquet(f"{previous_path}/arrivals").collect())
        if previous_path
        else {}
    )
    all_digests = applied_digests | daily_update_digests(updates_df)
    pending_days = sorted(
        day for day in all_digests if applied_digests.get(day) != all_digests[day]
    )

    def compute_metrics_since(start_day: date) -> DataFrame:
        if start_day < max(applied_digests, default=date.min):
            base_df = to_merged_schema(merged_master.as_cells(master_df))
            incoming_df = updates_df
        else:
            base_df = merged_master.rows()
            incoming_df = filter_by_received_date(updates_df, pending_days)
        base_df = base_df.withColumn(
            "update_id", F.expr("IF(origin = 'update', source_id, NULL)")
        )
        versioned_df = compute_validity_ranges(
            base_df, merged_master.as_cells(incoming_df), file_block_salt("source_id")
        )
        versioned_df = enrich_company(
            cast_cells(versioned_df, settings), consumer_domains, settings
        )
        return daily_figures(
            versioned_df, [day for day in all_digests if day >= start_day], settings
        )

    def build_history() -> DataFrame:
        history_df = spark.read.schema(_HISTORY_SCHEMA).parquet(
            *([f"{previous_path}/history"] if previous_path else [])
        )
        return (
            history_df.filter(history_df.run_day < pending_days[0]).unionByName(
                compute_metrics_since(pending_days[0])
            )
            if pending_days
            else history_df
        )

    if pending_days or not previous_path:
        with merged_master.versions.publishing() as path:
            digests_df = spark.createDataFrame(
                list(all_digests.items()), "day date, digest string"
            )
            run_concurrently(
                lambda: merged_master.write_next(
                    filter_by_received_date(updates_df, pending_days), path
                ),
                lambda: write_table(build_history(), f"{path}/history"),
                lambda: write_table(digests_df.repartition(1), f"{path}/arrivals"),
            )
    report_settings = replace(settings, as_of=max(all_digests, default=settings.as_of))
    export_df = merged_master.rows().selectExpr(_ROW_ID_EXPR, *EXPORT_COLUMNS)
    current_path = merged_master.current()
    publish_dashboard(
        export_df,
        output_dir,
        consumer_domains,
        report_settings,
        {"master": current_path},
    )
    return spark.read.parquet(f"{current_path}/history")
