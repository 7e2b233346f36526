"""Exact top-k search by inner product, as a Voronoi kNN join.

Data vectors are mapped onto a unit sphere by adding one dimension, and queries are normalised to unit length. In that
space the highest inner products correspond to the smallest distances, so the triangle inequality applies:

1. Pivots partition queries and data into Voronoi cells.
2. Each data cell is summarised by the ``k + 1`` vectors nearest to its pivot. They bound the distance to a query's
   neighbours, which gives each query cell a search radius (``reach``) around its pivot.
3. Neighbouring query cells form groups of bounded size. A data vector is replicated only to the groups whose search
   radius covers it.
4. Each group is searched locally, one slice of its data per task, and the per-slice top-k results are merged.

Pruning effectiveness depends on the data. Vectors without cluster structure are replicated to every group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    flatten,
    floor,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from closecast.llm.batches import batch_udf, limit_arrow_batch_size, lengths_to_offsets
from closecast.llm.rows import broadcast_if_small
from closecast.operators.skew import top_n_per_key
from closecast.runtime import materialize, get_task_count

N_PIVOTS = 256
SAMPLES_PER_PIVOT = 32
QUERIES_PER_GROUP = 4096
ROWS_PER_SLICE = 8192

_KMEANS_ITERATIONS = 8
_MATMUL_BATCH_QUERIES = 256

# Well above the rounding error of a distance on the unit sphere, so that rounding never prunes a true neighbour.
_TOLERANCE = 1e-5


def quantize(
    rows: DataFrame,
    scale: int,
    column: str = "embedding",
    keep: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Return the ``keep`` columns and an integer ``vector`` computed as ``floor(scale * x)``.

    The vector is null if any component is null or not finite.
    """
    doubles = col(column).cast("array<double>")
    is_finite = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.select(
        *keep,
        when(is_finite, transform(doubles, lambda x: floor(x * scale))).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    n_pivots: int = N_PIVOTS,
    queries_per_group: int = QUERIES_PER_GROUP,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs need an integer ``vec_id`` and an integer ``vector``. Self-matches (same id) are excluded, ties go to
    the smaller id, and a query has fewer than ``k`` rows only if there are too few candidates. Rows with a null id or
    vector are dropped, and duplicate ids are deduplicated by keeping the greatest vector. Shorter vectors are
    zero-padded. Scores that overflow 64 bits are clamped to the range of a long.

    The pivots are fitted on ``SAMPLES_PER_PIVOT * n_pivots`` vectors; they affect performance only, not the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries)
    data = _prepare_vectors(data)
    space = _PivotSpace.fit(queries, data, n_pivots)
    nearest_to_pivots = top_n_per_key(
        data.select("*", space.locate_data()), ["cell"], "distance, vec_id", k + 1
    )
    summaries = space.lift(space.matrix(nearest_to_pivots.toArrow()["vector"]))

    queries = materialize(queries.select("*", space.locate_queries(summaries, k)))
    cell_stats = (
        queries.groupBy("cell")
        .agg(count("*").alias("n_queries"), F.max("reach").alias("reach"))
        .toArrow()
    )
    router = _QueryRouter(space, cell_stats, queries_per_group)

    routed_data = materialize(data.withColumn("groups", router.groups_that_reach()))
    replicas = routed_data.select("vec_id", "vector", explode("groups").alias("group"))
    n_slices = ceil(count("*") / rows_per_slice).alias("n_slices")
    slice_counts = broadcast_if_small(
        materialize(replicas.groupBy("group").agg(n_slices))
    )
    replicas = replicas.join(slice_counts, "group").withColumn(
        "slice", pmod(xxhash64("vec_id"), "n_slices")
    )
    routed_queries = queries.select(
        "vec_id", "vector", "cell", router.group_of_query().alias("group")
    ).join(slice_counts, "group")
    routed_queries = routed_queries.withColumn(
        "slice", explode(sequence(lit(0), col("n_slices") - 1))
    )

    tiles = routed_queries.unionByName(replicas, allowMissingColumns=True).drop(
        "n_slices"
    )
    tiles = tiles.repartition(
        get_task_count(data.sparkSession), "group", "slice"
    ).groupBy("group", "slice")
    candidates = tiles.applyInArrow(
        lambda tile: _search_tile(tile, router, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    typed_df = limit_arrow_batch_size(rows).select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return materialize(valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(
        rows, range(_MATMUL_BATCH_QUERIES, len(rows), _MATMUL_BATCH_QUERIES)
    )


@dataclass
class _PivotSpace:
    """Maps vectors onto the unit sphere and holds the pivots that define its Voronoi cells."""

    width: int
    longest: float
    pivots: np.ndarray

    @classmethod
    def fit(cls, queries: DataFrame, data: DataFrame, n_pivots: int) -> _PivotSpace:
        squared_norm = aggregate(
            col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
        )
        stats = data.select(F.size("vector"), sqrt(squared_norm)).union(
            queries.select(F.size("vector"), lit(0.0))
        )
        width, max_norm = (
            stats.toDF("width", "length").agg(F.max("width"), F.max("length")).first()
        )
        space = cls(width or 0, max_norm or 1.0, np.zeros((1, (width or 0) + 1)))

        sample = (
            data.orderBy(xxhash64("vec_id"))
            .limit(SAMPLES_PER_PIVOT * n_pivots)
            .toArrow()
        )
        points = np.unique(space.lift(space.matrix(sample["vector"])), axis=0)
        if len(points):
            space.pivots = np.random.default_rng(0).permutation(points)[:n_pivots]
            for _ in range(_KMEANS_ITERATIONS):
                cells = _pairwise_distances(points, space.pivots).argmin(axis=1)
                space.pivots = np.stack(
                    [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
                )
        return space

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = np.zeros((len(vectors), self.width), np.int64)
        has_value = (
            np.arange(self.width) < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        matrix[has_value] = pc.list_flatten(vectors).to_numpy()
        return matrix

    def lift(self, data: np.ndarray) -> np.ndarray:
        scaled = data / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def direct(self, queries: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(queries.astype(np.float64), axis=1, keepdims=True)
        return np.column_stack([queries / np.maximum(norms, 1), np.zeros(len(queries))])

    def locate_data(self) -> Column:
        """Return each data vector's ``cell`` and its ``distance`` from that cell's pivot."""

        @batch_udf("cell long, distance double")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            distances = _pairwise_distances(
                self.lift(self.matrix(vectors)), self.pivots
            )
            return pa.StructArray.from_arrays(
                [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
            )

        return inline(array(assign_cells("vector")))

    def locate_queries(self, summaries: np.ndarray, k: int) -> Column:
        """Return each query's ``cell`` and ``reach``, the radius around the pivot that contains all its neighbours.

        Any ``k + 1`` rows include at most one self-match, so the farthest of them bounds the distance to a neighbour.
        """

        def knn_distance_bound(points: np.ndarray) -> np.ndarray | float:
            return (
                np.partition(_pairwise_distances(points, summaries), k)[:, k]
                if len(summaries) > k
                else np.inf
            )

        @batch_udf("cell long, reach double")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            points = self.direct(self.matrix(vectors))
            distances = _pairwise_distances(points, self.pivots)
            search_radius = distances.min(axis=1)
            for batch in _split_into_batches(np.arange(len(points))):
                search_radius[batch] += knn_distance_bound(points[batch])
            return pa.StructArray.from_arrays(
                [distances.argmin(axis=1), search_radius], ["cell", "reach"]
            )

        return inline(array(assign_cells("vector")))


class _QueryRouter:
    """Orders query cells by greedy nearest-neighbour traversal and splits that ordering into groups.

    Small cells share a group with cells that need mostly the same data, and a hot cell is split across several groups.
    """

    def __init__(
        self, space: _PivotSpace, cell_stats: pa.Table, queries_per_group: int
    ):
        self.space = space
        self.queries_per_group = queries_per_group
        self.sizes = np.zeros(len(space.pivots), np.int64)
        self.reach = np.full(len(space.pivots), -np.inf)
        self.sizes[cell_stats["cell"].to_numpy()] = cell_stats["n_queries"].to_numpy()
        self.reach[cell_stats["cell"].to_numpy()] = (
            cell_stats["reach"].to_numpy() + _TOLERANCE
        )

        distances = _pairwise_distances(space.pivots, space.pivots)
        cell_order = [0]
        while len(cell_order) < len(distances):
            distances[:, cell_order[-1]] = np.inf
            cell_order.append(distances[cell_order[-1]].argmin())
        self.starts = lengths_to_offsets(self.sizes[cell_order])[np.argsort(cell_order)]

    def group_of_query(self) -> Column:
        start, size = (lit(values)[col("cell")] for values in (self.starts, self.sizes))
        return floor((start + pmod(xxhash64("vec_id"), size)) / self.queries_per_group)

    def reached(self, data: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of whether each data vector is within the search radius of each of ``cells``."""
        return (
            _pairwise_distances(self.space.lift(data), self.space.pivots[cells])
            <= self.reach[cells]
        )

    def groups_that_reach(self) -> Column:
        cells = np.flatnonzero(self.sizes)
        first, last = (
            offsets[cells] // self.queries_per_group
            for offsets in (self.starts, self.starts + self.sizes - 1)
        )
        # All groups between two consecutive boundaries contain the same cells.
        boundaries = np.union1d(first, last + 1)
        coverage = (
            (first[:, None] <= boundaries[:-1]) & (boundaries[:-1] <= last[:, None])
        ).astype(np.float32)

        @batch_udf("array<struct<first: long, last: long>>")
        def find_group_ranges(vectors: pa.Array) -> pa.Array:
            is_needed = (
                self.reached(self.space.matrix(vectors), cells).astype(np.float32)
                @ coverage
                > 0
            )
            range_ids = np.nonzero(is_needed)[1]
            ranges = pa.StructArray.from_arrays(
                [boundaries[range_ids], boundaries[range_ids + 1] - 1],
                ["first", "last"],
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(is_needed.sum(axis=1)), ranges
            )

        return flatten(
            transform(
                find_group_ranges("vector"), lambda x: sequence(x["first"], x["last"])
            )
        )


def _inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using float64 when no precision can be lost and Python integers otherwise."""
    left = queries.astype(np.float64)
    right = data.astype(np.float64)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2.0**52:
        return (left @ right.T).astype(np.int64)
    int64_max = np.iinfo(np.int64).max
    return np.clip(
        queries.astype(object) @ data.astype(object).T, -int64_max, int64_max
    ).astype(np.int64)


def _search_tile(tile: pa.Table, router: _QueryRouter, k: int) -> pa.Table:
    """Return the top ``k`` rows of one data slice for each query in one group. Data rows have a null ``cell``."""
    query_rows = tile.filter(tile["cell"].is_valid())
    data_rows = tile.filter(tile["cell"].is_null()).sort_by("vec_id")
    query_ids = query_rows["vec_id"].to_numpy()
    queries = router.space.matrix(query_rows["vector"])
    data_ids = data_rows["vec_id"].to_numpy()
    vectors = router.space.matrix(data_rows["vector"])
    cells, cell_indices = np.unique(query_rows["cell"].to_numpy(), return_inverse=True)
    results = [np.zeros((3, 0), np.int64)]
    for cell_index, in_radius in enumerate(router.reached(vectors, cells).T):
        for batch in _split_into_batches(np.flatnonzero(cell_indices == cell_index)):
            results += _select_top_k(
                _inner_products(queries[batch], vectors[in_radius]),
                query_ids[batch],
                data_ids[in_radius],
                k,
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, data_ids: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield each query's top ``k`` matches by repeated argmax. ``data_ids`` is sorted, so ties go to the smaller id."""
    sentinel = np.iinfo(np.int64).min
    rows = np.arange(len(scores))
    scores[query_ids[:, None] == data_ids] = sentinel
    for _ in range(min(k, len(data_ids))):
        columns = scores.argmax(axis=1)
        matches = np.stack([query_ids, data_ids[columns], scores[rows, columns]])
        scores[rows, columns] = sentinel
        yield matches[:, matches[2] != sentinel]
