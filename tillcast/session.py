"""SparkSession setup for the CLI. Library functions use the session of their input DataFrames."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column slows query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One lag table generates more classes than the default codegen cache holds. These two settings let
    # subsequent monthly runs, nightly runs and micro-batches reuse the code compiled by the first.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile methods above this size, which tables with many lags would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # These narrow tables hold 100,000 rows per megabyte, so even small inputs benefit from more partitions.
    # Neither setting affects large inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "1m",
}


def create_session(
    app_name: str = "tillcast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Cluster size and addresses are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
