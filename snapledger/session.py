"""SparkSession configuration for snapledger jobs."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One load generates more classes than the default codegen cache holds, and streams reuse them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Job results do not depend on these settings."""
    return (
        SparkSession.builder.appName("snapledger")
        .config(map=SETTINGS | (overrides or {}))
        .getOrCreate()
    )
