"""Shared support for streaming jobs: checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.running import MergeFn, IncrementalTableStore, WriteFn

# State grows with the number of users or updates, so keep it on disk in RocksDB and checkpoint
# only each batch's changes. Values already set on the session take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = Lock()


class StreamJob(ABC):
    """Base class for a streaming job that keeps its checkpoint and tables under ``root``.

    Starting a job on a previously used root resumes it from its checkpoint. See
    ``IncrementalTableStore`` for ``compact_every`` and ``retire``.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = DEFAULT_SETTINGS,
        compact_every: int = 20,
        retire: bool = False,
    ):
        self.root, self.settings = root, settings
        self.tables = IncrementalTableStore(
            spark, root, self.merges(), compact_every, retire
        )

    def merges(self) -> dict[str, MergeFn]:
        """Return the merge functions by table name; see ``IncrementalTableStore``."""
        return {}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, write: WriteFn) -> None:
        """Write the changes from one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of its last committed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a batch every ``interval``, or without one process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self._store_once)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(stream_df.sparkSession):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.tables.last_batch():
            # Spark replays a batch that was stored just before the query stopped. It must still
            # be executed, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.tables.batch(batch_id) as write:
            self.store(batch_df, write)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults.

    A query copies the session config when it starts, so they are needed only during startup.
    """
    with _start_lock:
        missing_keys = [
            key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, STATE_STORE_CONFIG[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update mode.

    Unlike streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so
    a heavily repeated row cannot skew one task. ``current_timestamp`` is fixed per batch, even
    when that batch is replayed.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
