"""Spark session defaults, size thresholds and concurrent execution of actions."""

from __future__ import annotations

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # RocksDB spills streaming state to disk instead of filling the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use smaller batches because a single snapshot or response can be several megabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # A single load generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class SizeThreshold:
    """A configurable threshold for splitting work. Affects query plans, never results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SLICE_ROWS = SizeThreshold("spark.tripwake.sliceRows", 131_072)
TASK_ROWS = SizeThreshold("spark.tripwake.taskRows", 250_000)
BROADCAST_ROWS = SizeThreshold("spark.tripwake.broadcastRows", 200_000)
GRAPH_BLOCK_EDGES = SizeThreshold("spark.tripwake.graphBlockEdges", 250_000)
FEATURES_PER_FILE = SizeThreshold("spark.tripwake.featuresPerFile", 100_000)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tripwake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys when parsing variants, keeping the last value as the feeds do.

    Spark has no per-expression option for this, so the decoders enable it on the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a size is already configured.

    Spark's default suits small rows, but a worker would hold thousands of HTML pages at once.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, "4m")


def register_module_by_value(module_name: str) -> None:
    """Pickle a module by value so UDFs can call it without it being installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results.

    All actions finish before any exception is propagated.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
    return [future.result() for future in futures]
