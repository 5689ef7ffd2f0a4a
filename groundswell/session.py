"""SparkSession creation, temporary config overrides and parallelism helpers."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MIN_ROWS_PER_TASK = 12_500
MAX_ROWS_PER_TASK = 1_000_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Large enough to cache all of a trigger's generated code and avoid recompiling it every time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column slows down plan construction on each trigger.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the jobs' SparkSession. If `master` is omitted, `spark-submit` sets it."""
    builder = SparkSession.builder.appName("groundswell")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(
        _SHUFFLE_PARTITIONS_KEY
    ):
        # With the default 200 state store partitions, one machine cannot keep up with its triggers.
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within the block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently so that query planning overlaps with execution."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the task count for `row_count` rows where adaptive execution cannot choose it."""
    cores = spark.sparkContext.defaultParallelism
    cores_to_use = min(cores, math.ceil(row_count / MIN_ROWS_PER_TASK))
    return max(1, cores_to_use, math.ceil(row_count / MAX_ROWS_PER_TASK))


def fixed_partitioning(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Use a fixed shuffle partition count, sized for `row_count` rows, within the block.

    A DataFrame partitioned and materialized in the block keeps its partitioning, so a loop can join
    it repeatedly without reshuffling it. Adaptive execution would lose that partitioning.
    """
    settings = {
        "spark.sql.adaptive.enabled": "false",
        _SHUFFLE_PARTITIONS_KEY: str(estimate_task_count(spark, row_count)),
        # Lets identical stages reuse compiled code across loop iterations.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return temporary_settings(spark, settings)
