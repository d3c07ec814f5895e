"""Spark session configuration, and helpers for partition sizing and concurrent jobs."""

from __future__ import annotations

import contextvars
import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings don't affect results; every job also runs on an externally created session.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied only when not already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
}
MAX_TASKS_FOR_SMALL_INPUT = 32
ROWS_PER_TASK = 500_000


def build_session(
    app_name: str = "slicehouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name in DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(name, DEFAULT_SETTINGS[name])
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, which is very large without statistics."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(rows: DataFrame) -> bool:
    """Whether Spark's size figure for `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input so that expensive work isn't limited to one or two tasks.

    Rows with equal `keys` are co-located. Large inputs already have many tasks and aren't shuffled.
    """
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, MAX_TASKS_FOR_SMALL_INPUT
    )
    return rows.repartition(num_partitions, *keys) if is_small(rows) else rows


def repartition_if_large(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into enough partitions to join or aggregate `count` rows.

    AQE coalesces partitions by compressed size, which can leave one task sorting millions of narrow
    rows, but it respects an explicit partition count. Smaller inputs are left to AQE.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(count / ROWS_PER_TASK)
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return rows
    return rows.repartition(max(num_partitions, get_shuffle_partitions(spark)), *keys)


def compute_num_blocks(spark: SparkSession, count: int, per_block: int) -> int:
    """Return the block count for `count` rows at `per_block` each, with a floor for parallelism."""
    min_blocks = min(spark.sparkContext.defaultParallelism, MAX_TASKS_FOR_SMALL_INPUT)
    return max(math.ceil(count / per_block), min_blocks)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item concurrently, so that small tables don't wait behind large ones.

    All jobs finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(job),
                item,
            )
            for item in items
        ]
    return [future.result() for future in futures]
