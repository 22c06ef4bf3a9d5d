"""Atomic publishing with numbered versions.

A job writes a new version alongside the old ones and commits it by writing a marker file last.
Readers use the latest committed version, so they never see partial results and an interrupted
run is harmless. This needs no atomic rename, so it also works on object stores. Nothing is ever
overwritten.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import NotPublishedError
from rollbook.sources.scratch import write_table

_COMPLETE = "_COMPLETE"
_VERSION_DIR_PATTERN = re.compile(r"(?:.*/)?v(\d+)-[0-9a-f]+")
_SHARD_DIR_PATTERN = re.compile(r"vs\d+")


class HadoopDirectory:
    """A Hadoop FileSystem wrapper for the few file operations that Spark has no API for."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = ".") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._new_path(self._path, name))

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self, name: str = ".") -> list[str]:
        """List the sorted entry names of the directory or a subdirectory; empty if missing."""
        if not self.exists(name):
            return []
        entries = self._files.listStatus(self._new_path(self._path, name))
        return sorted(entry.getPath().getName() for entry in entries)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._new_path(self._path, name), False).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry within the directory."""
        source, target = (
            self._new_path(self._path, entry) for entry in (name, new_name)
        )
        if not self._files.rename(source, target):
            raise OSError(f"could not rename {source} to {target}")


class VersionStore:
    """The published versions under one root directory.

    With ``shelved``, versions are sharded into nested directories of 10,000 and 100 versions, so
    finding the latest of many versions lists only three small directories.
    """

    def __init__(self, spark: SparkSession, root: str, shelved: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self._shelved = shelved
        self._folder = HadoopDirectory(spark, self.root)

    def _names_backwards(self, shard_prefix: str = "") -> Iterator[str]:
        for name in reversed(self._folder.names(shard_prefix or ".")):
            if _SHARD_DIR_PATTERN.fullmatch(name):
                yield from self._names_backwards(f"{shard_prefix}{name}/")
            else:
                yield shard_prefix + name

    def newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield the number and path of each committed version, newest first."""
        last_version = None
        for name in self._names_backwards():
            match = _VERSION_DIR_PATTERN.fullmatch(name)
            if (
                match
                and int(match[1]) != last_version
                and self._folder.exists(f"{name}/{_COMPLETE}")
            ):
                last_version = int(match[1])
                yield last_version, f"{self.root}/{name}"

    def latest_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return next((version for version, _ in self.newest_first()), -1)

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for _, path in self.newest_first():
            return path
        raise NotPublishedError(f"nothing has been published in {self.root}")

    @contextmanager
    def publishing(self, version: int | None = None) -> Iterator[str]:
        """Yield the path of a new version and commit it if the block exits without error."""
        if version is None:
            version = self.latest_number() + 1
        shard_prefix = (
            f"vs{version // 10_000:06d}/vs{version // 100:08d}/"
            if self._shelved
            else ""
        )
        path = f"{self.root}/{shard_prefix}v{version:010d}-{uuid.uuid4().hex[:8]}"
        yield path
        HadoopDirectory(self.spark, path).touch(_COMPLETE)


def publish_table(df: DataFrame, root: str) -> DataFrame:
    """Publish a DataFrame as a new version under ``root`` and read it back."""
    with VersionStore(df.sparkSession, root).publishing() as path:
        return write_table(df, path)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest version of the table published under ``root``."""
    return spark.read.parquet(VersionStore(spark, root).latest())
