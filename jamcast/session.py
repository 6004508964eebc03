"""Spark session setup and fault-tolerant materialization of intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
TIMESTAMP_STATS_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **TIMESTAMP_STATS_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Clean up unreferenced checkpoints in long-running sessions.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch runs more plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the plan description after every stage, and the default mode is the slowest.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the call site of every column would dominate micro-batch planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

INPUT_BYTES_PER_TASK = 2**20
UNKNOWN_BYTES = 2**50


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("jamcast").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with SQL settings overridden, leaving the original unchanged."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="jamcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/jamcast-{uuid.uuid4().hex}"


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows``. ``UNKNOWN_BYTES`` or more means it is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count for an expensive operation on ``rows`` from its input size.

    Uses at least the default parallelism, capped at the session's number of shuffle partitions.
    """
    spark = rows.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(rows) // INPUT_BYTES_PER_TASK,
    )
    return min(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_scratch(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read it back, for use in iterative algorithms.

    A checkpoint inherits its plan's size estimate, which joins multiply on every iteration until
    query planning stalls. Reading from Parquet resets the estimate to the actual size.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    # Spark may not coalesce the partitions of a cached plan, however small they are.
    rows = rows.coalesce(estimate_task_count(rows))
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all, then return their results or raise."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
