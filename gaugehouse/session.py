"""SparkSession defaults and helpers for this library."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Clean up unreferenced checkpoints, which would accumulate in sessions that run for weeks.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Deduplication state holds one entry per key and quickly outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a class loader per session, all generated code is recompiled for each stream and looked up remotely.
    "spark.sql.artifact.isolation.enabled": "false",
    # One load generates more classes than the default cache holds, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Every AQE update sends listeners a plan description, which is verbose by default.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the defaults; ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("gaugehouse").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share the driver's JVM, disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@contextmanager
def lists_by_sorting(spark: SparkSession) -> Iterator[None]:
    """Temporarily use sort-based aggregation, so `collect_list` and similar functions buffer one group at a time.

    The default object hash aggregation falls back to sorting after a few groups, and its partial and final phases
    then each sort separately.
    """
    config_key = "spark.sql.execution.useObjectHashAggregateExec"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, False)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits actions to run concurrently, so small writes can use idle executors.

    Submitted actions are cancelled along with the caller's. Exiting the block waits for all of them to finish.
    """
    with ThreadPoolExecutor() as pool:
        yield lambda action, *args: pool.submit(
            inheritable_thread_target(spark)(action), *args
        )
