"""Default Spark configuration for the CLI. The library itself does not require these settings."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled rows are narrow but expensive to process, so small inputs still need all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Loops, streams and jobs in a single run reuse far more plans than the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state holds a running total per product or profile, which can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column adds seconds to wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "bindery") -> SparkSession.Builder:
    """Return a builder with the recommended settings for the caller to customize and start."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)
