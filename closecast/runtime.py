"""Spark session utilities: parallelism, shared scratch space and lineage truncation."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from closecast.columns import LOT
from closecast.sources.buckets import get_lot_partition_count, read_lots, write_lots
from closecast.sources.files import Location, TemporaryFolder, parquet_writer

MAX_PARALLEL_ACTIONS = 16

# Maximum number of files to sample when estimating a table's size.
_FILE_SAMPLE_SIZE = 64

_FOLDERS_TO_RELEASE: ContextVar[list[TemporaryFolder]] = ContextVar("to_release")


def build_session(app_name: str = "closecast", **config: str) -> SparkSession:
    """Get or create a session with the recommended configuration. Jobs do not depend on it for correctness."""
    default_config = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # A single feature job generates more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Tables are partitioned by month, and listing a few dozen partitions on the driver is faster than running a job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=default_config | config)
        .getOrCreate()
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for compute-heavy stages, which must not be coalesced despite their small input."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


def compute_task_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return the smallest multiple of :func:`get_task_count` that splits ``amount`` into at most ``per_task`` each."""
    parallelism = get_task_count(spark)
    return parallelism * max(math.ceil(amount / per_task / parallelism), 1)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files without running a Spark job. Returns 0 for streams."""
    files = [] if rows.isStreaming else sorted(rows.inputFiles())
    if not files:
        return 0
    sample = files[:: math.ceil(len(files) / _FILE_SAMPLE_SIZE)]
    return (
        sum(Location(rows.sparkSession, unquote(file)).size() for file in sample)
        * len(files)
        // len(sample)
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = TemporaryFolder(
            Location(spark, f"file://{tempfile.gettempdir()}"), "closecast"
        ).path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder in the checkpoint directory. It is deleted when the application exits."""
    return TemporaryFolder(Location(spark, _get_checkpoint_dir(spark)), "closecast")


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete the data that :func:`materialize` wrote inside the block. It must not be read afterwards."""
    folders = []
    token = _FOLDERS_TO_RELEASE.set(folders)
    try:
        yield
    finally:
        _FOLDERS_TO_RELEASE.reset(token)
        for folder in folders:
            folder.release()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so that multiple consumers do not recompute it.

    Unlike a cache, the copy survives executor loss. Unlike a checkpoint, it supports column pruning
    and gives the optimizer accurate size statistics. Partitioning by lot is preserved.
    """
    return materialize_and_release(rows.sparkSession, lambda: rows)


def materialize_and_release(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``compute`` and delete its intermediate scratch data."""
    folder = create_scratch_folder(spark)
    _FOLDERS_TO_RELEASE.get([]).append(folder)
    with releasing_scratch():
        df, target = compute(), folder / "rows"
        if get_lot_partition_count(df):
            write_lots(df, target)
            return read_lots(target, df.drop(LOT).schema.toNullable().toDDL()).select(
                df.columns
            )
        parquet_writer(df).save(target.path)
    return spark.read.schema(df.schema).parquet(target.path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, preserving partitioning and sort order."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
