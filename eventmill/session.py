"""Spark session setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SMALL_SPLIT_BYTES = 16 << 20

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON lines compress tenfold and are expensive to parse, so spread even a few megabytes across several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # One export overflows the default codegen cache, so a stream would recompile its classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression slows down building wide DataFrames.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state is never evicted here, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, memory and shuffle partitions come from ``spark-submit`` or ``config``."""
    return (
        SparkSession.builder.appName("eventmill")
        .config(map={**_DEFAULTS, **(config or {})})
        .getOrCreate()
    )


def derive_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the SparkContext and config of ``spark``, plus ``overrides``. ``spark`` is not modified."""
    new_session = spark.newSession()
    inherited_config = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_config.get(key) != value:
            try:
                new_session.conf.set(key, value)
            except AnalysisException as exc:
                # getOrCreate() on a running session also records static configs, which cannot be set at runtime.
                if exc.getCondition() not in (
                    "CANNOT_MODIFY_CONFIG",
                    "CANNOT_MODIFY_STATIC_CONFIG",
                ):
                    raise
    return new_session


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Derive a session whose input splits are small enough for each task to sort in memory.

    A partitioned write sorts each task's rows, and events are many times larger in memory than on disk.
    """
    return derive_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(SMALL_SPLIT_BYTES)}
    )
