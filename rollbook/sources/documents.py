"""Atomic publishing of a set of JSON documents."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.versions import HadoopDirectory, VersionStore


def publish_documents(documents: Mapping[str, DataFrame], root: str) -> str:
    """Write each single-row DataFrame's ``json`` to ``<name>.json`` in a new version; return its path."""
    documents_df = reduce(
        DataFrame.union,
        (
            df.select(F.lit(name).alias("name"), "json")
            for name, df in documents.items()
        ),
    )
    with VersionStore(documents_df.sparkSession, root).publishing() as version_path:
        documents_df.write.partitionBy("name").text(f"{version_path}/_parts")
        version_dir = HadoopDirectory(documents_df.sparkSession, version_path)
        for name in documents:
            partition_dir = f"_parts/name={name}"
            (part_file,) = (
                entry
                for entry in version_dir.names(partition_dir)
                if entry.startswith("part-")
            )
            version_dir.rename(f"{partition_dir}/{part_file}", f"{name}.json")
    return version_path


def read_documents(spark: SparkSession, version_path: str) -> DataFrame:
    """Read a published version's documents as ``report`` (document name) and ``json`` columns."""
    return spark.read.text(version_path).selectExpr(
        "substring_index(_metadata.file_name, '.', 1) AS report", "value AS json"
    )
