"""Partitioning by lot: a small group of one basket's members, colocated in one partition from bars to model.

A step with its features is ten times the size of its bar, so bars are partitioned by lot before features are computed.
Datasets and derived sets are bucketed by lot, so downstream jobs can read them without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from closecast.columns import LOT, LOT_PARTITIONS
from closecast.functions.sql import with_sql_columns
from closecast.runtime import estimate_input_bytes, compute_task_count
from closecast.sources.buckets import get_lot_partition_count

# Each group of consecutive members is hashed to one of its basket's shards. A lot is one shard of one basket.
MEMBERS_PER_GROUP = 8
NUM_SHARDS = 1024
SHARD_EXPR = (
    f"int(pmod(xxhash64(basket_id, ticker_idx DIV {MEMBERS_PER_GROUP}), {NUM_SHARDS}))"
)

# How much one task can sort in memory, as a step count and as bytes on disk.
STEPS_PER_TASK = 250_000
_STEP_BYTES_PER_TASK = 48 << 20

Batches = Iterator[pa.RecordBatch]


def assign_lots(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Derive the ``lot`` column from ``basket_id`` and ``ticker_idx``, and repartition by it."""
    rows_with_lot = with_sql_columns(
        rows, **{LOT: f"concat_ws('/', {SHARD_EXPR}, basket_id)"}
    )
    return rows_with_lot.withMetadata(LOT, {LOT_PARTITIONS: n_partitions}).repartition(
        n_partitions, LOT
    )


def repartition_by_lot(steps: DataFrame) -> DataFrame:
    """Repartition steps by lot. Bucketed input reuses its existing partition count to avoid a shuffle."""
    if n_partitions := get_lot_partition_count(steps):
        return steps.repartition(n_partitions, LOT)
    return assign_lots(
        steps,
        compute_task_count(
            steps.sparkSession, estimate_input_bytes(steps), _STEP_BYTES_PER_TASK
        ),
    )


def map_lots(
    steps: DataFrame,
    sort_columns: Sequence[str],
    func: Callable[[Batches], Batches],
    schema: StructType,
) -> DataFrame:
    """Stream each lot from :func:`repartition_by_lot` through ``func``, sorted by ``sort_columns``."""

    def process_lot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(batches)

    return (
        steps.sortWithinPartitions(LOT, *sort_columns)
        .groupBy(LOT)
        .applyInArrow(process_lot, schema)
    )
