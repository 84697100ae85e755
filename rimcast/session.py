"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 4 * 2**20
SETTINGS = {
    # Recording the call site of every column expression costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and batched jobs exceed the default codegen cache size of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("rimcast").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and not spark.sparkContext.getConf().contains(
        SHUFFLE_PARTITIONS
    ):
        # The default of 200 partitions creates far too many streaming state files in local mode.
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at a few megabytes, for actions on large rows such as pages.

    Python workers retain the memory allocated for their largest batches. The limit is session-wide,
    so concurrent actions that use it must also be wrapped in an outer ``small_batches`` block.
    """
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES)
    spark.conf.set(
        ARROW_BATCH_BYTES, min(spark._jconf.arrowMaxBytesPerBatch(), SMALL_BATCH_BYTES)
    )
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES, previous_limit)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization.

    All actions run to completion before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
