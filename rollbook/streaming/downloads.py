"""Streaming ingestion of ZIP downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.skew import file_block_salt, lookup_join
from rollbook.schema import EXPORT_COLUMNS
from rollbook.sources.exports import scan_downloads
from rollbook.sources.running import MergeFn, WriteFn
from rollbook.streaming.job import StreamJob


class DownloadIngest(StreamJob):
    """Ingest each report's records from its latest valid download, and log rejected downloads.

    A download is parsed into records only if it becomes its report's master. The small ``masters``
    table tracks which stored records are current, so replacing one report never rewrites another.
    """

    def merges(self) -> dict[str, MergeFn]:
        return {
            "masters": self._newest,
            "records": self._current_records,
            "rejected": lambda df: df.distinct(),
        }

    def store(self, batch_df: DataFrame, write: WriteFn) -> None:
        scan = scan_downloads(batch_df, self.settings)
        candidates_df = scan.accepted.select("report_id", "requested_at", "download_id")
        existing_df = self.tables.parts("masters", like=candidates_df)
        latest_df = self._newest(candidates_df.union(existing_df)).join(
            existing_df, "download_id", "left_anti"
        )
        new_masters_df = write("masters", latest_df.select(*candidates_df.columns))
        selected_df = scan.accepted.join(new_masters_df, "download_id", "left_semi")
        write("records", scan.records(selected_df.drop("requested_at")))
        write("rejected", scan.rejected)

    def result(self) -> DataFrame:
        return self.tables.read("records").select(
            "report_id", "record_no", "download_id", *EXPORT_COLUMNS
        )

    def rejected(self) -> DataFrame:
        """Return each rejected download with its verdict and rejection reason."""
        return self.tables.read("rejected")

    @staticmethod
    def _newest(downloads_df: DataFrame) -> DataFrame:
        latest_download = F.max(F.struct("requested_at", "download_id")).alias("newest")
        return (
            downloads_df.groupBy("report_id")
            .agg(latest_download)
            .select("report_id", "newest.*")
        )

    def _current_records(self, records_df: DataFrame) -> DataFrame:
        masters_df = self.tables.read("masters").select("download_id")
        current_df = lookup_join(
            records_df, masters_df, ["download_id"], file_block_salt("record_no")
        )
        return current_df.select(*records_df.columns)
