"""Spark session defaults, the shared scratch folder, and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cohortlake.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# Applied only to sessions created by this library.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark otherwise records only average block sizes, which hides skewed partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A refresh runs over a hundred stages, so per-stage overhead adds up.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Applied to any session, including one supplied by the caller.
_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which would make parsing order fields twice as slow.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Fact tables take about 20x their Parquet size in memory, so sorting a default 128 MB partition would spill.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Listing a few dozen monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Streams never drop late rows, so state grows with the number of keys and must be stored on disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(app_name: str = "cohortlake") -> SparkSession:
    """Get or create a session for the CLI. Master, memory and partition counts come from ``spark-submit``."""
    return apply_defaults(
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings without overriding explicit ones. None of them affects results."""
    defaults = dict(_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access and that lasts until the application exits.

    The path is under ``spark.checkpoint.dir``, which may be unset only for single-machine sessions.
    """
    shared = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared = Path(tempfile.gettempdir()).as_uri()
    return f"{_make_scratch_folder(spark, shared)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str, **write_options: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. This truncates lineage and survives executor loss."""
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.options(**write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that their Spark jobs share the cluster.

    On the first failure, cancel the jobs of all other steps and re-raise the exception.
    """
    tag = f"cohortlake-{uuid.uuid4().hex}"

    def run_with_tag(step: Callable[[], Result]) -> Result:
        spark.sparkContext.addJobTag(tag)
        return step()

    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), step)
            for step in steps
        ]
        done, running = wait(futures, return_when=FIRST_EXCEPTION)
        # Cancel repeatedly, because a step that was between jobs will still submit its next one.
        while running:
            spark.sparkContext.cancelJobsWithTag(tag)
            running = wait(running, timeout=0.2).not_done
    for future in done:
        future.result()
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item using ``run_concurrently`` and return the results keyed by item."""
    return dict(
        zip(
            items,
            run_concurrently(spark, *(functools.partial(func, item) for item in items)),
        )
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@functools.cache
def _make_scratch_folder(spark: SparkSession, shared: str) -> str:
    return files.make_temporary_folder(spark, shared)
