"""Fingerprints for checking that stored state matches the current master data and settings."""

from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from rollbook.settings import Settings
from rollbook.sources.tables import has_table, table_path


def content_fingerprint(df: DataFrame) -> str:
    """Return a short fingerprint of a DataFrame's rows that is independent of row order."""
    row_count, hash_sum = df.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS decimal(28)))"
    ).first()
    return f"{row_count}:{hash_sum}"


def file_fingerprint(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Fingerprint the tables' file paths, sizes and modification times without reading the data."""
    paths = [
        table_path(data_dir, name)
        for name in table_names
        if has_table(spark, data_dir, name)
    ]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return content_fingerprint(files_df.select("path", "length", "modificationTime"))


def build_origin_id(fingerprint: str, settings: Settings) -> str:
    """Build an ID from the master data's fingerprint and the settings, ignoring ``as_of``."""
    return sha256(
        f"{fingerprint} {replace(settings, as_of=None)}".encode()
    ).hexdigest()[:16]
