"""Readers for input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.versions import HadoopDirectory

EXPORT_TABLE_SCHEMAS = {
    "export_archives": "download_id bigint, report_id bigint, requested_at timestamp_ntz, "
    "landed_at timestamp_ntz, export_status string, payload binary",
    "saved_exports": "report_id bigint, saved_at timestamp_ntz, csv_text string",
}

# Caps the micro-batch size when a stream starts with a large backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    return HadoopDirectory(spark, table_path(data_dir, name)).exists()


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table as stored. Passing ``schema`` avoids a schema inference job."""
    return spark.read.load(table_path(data_dir, name), "parquet", schema)


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the two export tables, or return an empty DataFrame if it is missing."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return spark.createDataFrame([], EXPORT_TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that processes each existing or newly added file once."""
    schema = read_table(spark, data_dir, name).schema
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(table_path(data_dir, "{" + name + "}"))
    )
