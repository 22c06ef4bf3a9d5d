"""Scratch storage in the cluster's shared checkpoint directory.

Data stored here survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import RollbookError


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session that names no such folder falls back to a temporary one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RollbookError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage. Use for results that are reused."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new path and read it back.

    For wide tables this is faster than ``materialize``, since readers benefit from column pruning.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Call ``write_table`` on a new scratch path, giving later plans accurate size statistics."""
    return write_table(df, new_scratch_path(df.sparkSession, prefix))


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    This lets the small final stages of one step overlap with the scans of another.
    """
    with_active_session = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(with_active_session(step)) for step in steps]
        return [future.result() for future in futures]
