"""Storage for tables that are updated incrementally, one batch at a time."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import NotPublishedError
from rollbook.sources.scratch import write_table
from rollbook.sources.versions import HadoopDirectory, VersionStore

MergeFn = Callable[[DataFrame], DataFrame]
WriteFn = Callable[[str, DataFrame], DataFrame]


class IncrementalTableStore:
    """A set of named tables to which each batch commits its changes atomically.

    A batch writes only a delta, never the whole table. ``merge_fns`` defines how each table's
    deltas are merged, for example by summing or by keeping the latest row per key. Deltas are
    merged on read, and compacted every ``compact_every`` batches to limit their number.

    With ``retire``, each compaction deletes the data superseded by the previous compaction, which
    gives readers a full cycle to finish. Only data written by this instance is ever deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge_fns: Mapping[str, MergeFn],
        compact_every: int = 20,
        retire: bool = False,
    ):
        self._spark = spark
        self._merges = merge_fns
        self._compact_every = compact_every
        self._batches = VersionStore(spark, f"{root}/batches", shelved=True)
        self._compacted = VersionStore(spark, f"{root}/compacted", shelved=True)
        self._retire, self._written = retire, {}

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._batches.latest_number()

    @contextmanager
    def batch(self, batch_id: int) -> Iterator[WriteFn]:
        """Yield a function that writes one table's delta for this batch and reads it back."""
        with self._batches.publishing(batch_id) as path:
            yield lambda name, delta_df: write_table(delta_df, f"{path}/{name}")
        self._note(path, batch_id)
        if (
            batch_id - (last_compacted_id := self._compacted.latest_number())
            >= self._compact_every
        ):
            with self._compacted.publishing(batch_id) as path:
                for name in self._merges:
                    write_table(self.read(name), f"{path}/{name}")
            self._note(path, batch_id)
            for stale_path in [
                p for p, version in self._written.items() if version < last_compacted_id
            ]:
                HadoopDirectory(self._spark, stale_path).remove()
                del self._written[stale_path]

    def _note(self, path: str, batch_id: int) -> None:
        if self._retire:
            self._written[path] = batch_id

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last committed batch."""
        paths = self._paths(name)
        if not paths:
            raise NotPublishedError(f"no batch has been stored in {self._batches.root}")
        unmerged_df = self._spark.read.parquet(*paths)
        return self._merges[name](unmerged_df) if name in self._merges else unmerged_df

    def parts(self, name: str, like: DataFrame) -> DataFrame:
        """Read a table's unmerged rows with the schema of ``like``; empty before any batch."""
        paths = self._paths(name)
        return (
            self._spark.read.schema(like.schema).parquet(*paths)
            if paths
            else like.limit(0)
        )

    def _paths(self, name: str) -> list[str]:
        """Return the paths of a table's latest compacted snapshot and all later deltas.

        A table without a merge function is written in full by every batch, so only its latest
        path is returned.
        """
        batches = self._batches.newest_first()
        if name not in self._merges:
            return [f"{path}/{name}" for _, path in islice(batches, 1)]
        snapshot = list(islice(self._compacted.newest_first(), 1))
        deltas = takewhile(
            lambda batch: not snapshot or batch[0] > snapshot[0][0], batches
        )
        return [f"{path}/{name}" for _, path in (*snapshot, *deltas)]
