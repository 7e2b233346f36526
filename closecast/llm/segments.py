"""Search a table too large for one task: partition it into segments, index each, and stream queries to the indexes."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from closecast.functions.arrays import find_key_slices
from closecast.llm.batches import Batches, map_batches
from closecast.runtime import materialize, get_task_count

# Above this many queries, segments are replicated across lanes (salt buckets) to spread the queries over more tasks.
QUERIES_PER_LANE = 65_536

SearchFn = Callable[[pa.RecordBatch], pa.RecordBatch]


class Segments:
    """Materialized ``rows``, range-partitioned by ``sort_cols`` and tagged with a ``segment`` id.

    The last sort column should be unique, so that a large group of equal rows is spread over several segments.
    """

    def __init__(
        self, df: DataFrame, sort_cols: Sequence[Column | str], rows_per_segment: int
    ):
        partitioned = df.repartitionByRange(
            max(math.ceil(df.count() / rows_per_segment), 1), *sort_cols
        )
        self.rows = materialize(partitioned.withColumn("segment", spark_partition_id()))
        self.last = self.rows.agg(F.max("segment")).first()[0] or 0

    def every(self) -> Column:
        """Return an array column of all segment ids."""
        return sequence(lit(0), lit(self.last))


def search_segments(
    data: DataFrame,
    queries: DataFrame,
    n_queries: int,
    index: Callable[[pa.Table], SearchFn],
    schema: str,
) -> DataFrame:
    """Build an ``index`` over each ``segment`` of ``data`` and run that segment's ``queries`` against it.

    A task holds one segment in memory at a time. Queries must have a ``vec_id`` and are streamed in batches.
    """
    n_lanes = max(math.ceil(n_queries / QUERIES_PER_LANE), 1)
    keys = ["segment", "lane"]
    replicated = data.withColumn("lane", explode(sequence(lit(0), lit(n_lanes - 1))))
    salted = queries.withColumn("lane", pmod(xxhash64("vec_id"), n_lanes)).withColumn(
        "is_asked", lit(True)
    )
    combined = replicated.withColumn("is_asked", lit(False)).unionByName(
        salted, allowMissingColumns=True
    )

    def search_partition(batches: Batches) -> Batches:
        chunks = (
            batch[key_slice]
            for batch in batches
            for key_slice in find_key_slices(batch, [*keys, "is_asked"])
        )
        for _, group in groupby(
            chunks, key=lambda chunk: [chunk[name][0].as_py() for name in keys]
        ):
            search = None
            for is_query, side_chunks in groupby(
                group, key=lambda chunk: chunk["is_asked"][0].as_py()
            ):
                if not is_query:
                    search = index(pa.Table.from_batches(side_chunks).sort_by("vec_id"))
                elif search:
                    yield from map(search, side_chunks)

    ordered = combined.repartition(
        get_task_count(data.sparkSession), *keys
    ).sortWithinPartitions(*keys, "is_asked")
    return map_batches(ordered, search_partition, schema)


def merge_top_k(results: DataFrame, query_keys: Sequence[str], k: int) -> DataFrame:
    """Merge segment results into each query's top ``k`` by ``score``, adding ``rank``. Lower ``vec_id`` breaks ties."""
    rank = row_number().over(
        Window.partitionBy(*query_keys).orderBy(desc("score"), "vec_id")
    )
    return results.withColumn("rank", rank).filter(col("rank") <= k)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, kind: type
) -> np.ndarray:
    """Convert lists of at most ``width`` numbers to the rows of a zero-padded matrix of dtype ``kind``."""
    matrix = np.zeros((len(vectors), width), kind)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
