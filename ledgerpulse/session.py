"""SparkSession setup for the CLI and tests; library code uses the caller's session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Event rows are narrow and compress well, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # No stream needs a watermark to emit rows, so state eviction can wait for a non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Per-user streams keep one state row per user, so the state may not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Let Spark clean up checkpoints from earlier micro-batches once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job compiles more than the default 100 classes, and plans repeat across loads and batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to `spark-submit`."""
    config = {**SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("ledgerpulse").config(map=config)
    return (builder.master(master) if master else builder).getOrCreate()
