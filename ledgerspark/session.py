"""Spark session builder with recommended tuning settings. The settings do not affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming counts keep one state row per store and day, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A warehouse load generates more classes than the default cache holds, and each micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Building the ICU case tables takes seconds per JVM; Java's built-in mapping gives the same lowercase results.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column operation doubles the time spent building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, which ``settings`` may extend or override."""
    builder = SparkSession.builder.appName("ledgerspark")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
