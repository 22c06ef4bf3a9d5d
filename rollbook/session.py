"""SparkSession setup for running the jobs standalone."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only; none of these settings affects results.
SPARK_TUNING_CONFIG = {
    # Capturing the call site of every column expression costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A dashboard run generates more classes than the codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this bytecode size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming jobs would otherwise retain the checkpointed intermediate results of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "rollbook", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. The master URL and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SPARK_TUNING_CONFIG, **(config or {})})
        .getOrCreate()
    )
