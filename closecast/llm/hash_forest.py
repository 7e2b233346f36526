"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Each tree hashes a vector to one bit per random hyperplane and is stored as a sorted array of hash keys. A search starts
at the longest prefix that the query shares with any row. It then shortens the prefix one bit at a time across all trees
and scores the newly matched rows (Bawa et al., "LSH Forest"). It stops once any row as close as the k-th best would
have been found with high probability (Aumüller et al., "PUFFINN"), so the size and distribution of the data affect the
cost but not the recall.

The forest is split into segments by the first tree's hash key. A query first searches its own segment, which is the
most likely to contain its neighbours. The k-th best score from that segment is a lower bound that lets the search stop
early in all other segments.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    size,
    when,
)

from closecast.llm.batches import batch_udf, spread
from closecast.llm.segments import (
    Segments,
    merge_top_k,
    to_padded_matrix,
    search_segments,
)
from closecast.runtime import materialize

ROWS_PER_SEGMENT = 16_384

# The tree index and hash bits are packed into one long, so a single sorted array holds all trees.
HASH_BITS = 56
MAX_TREES = 128

_MATMUL_BATCH_ROWS = 512


@dataclass(frozen=True)
class LshForestConfig:
    """LSH forest settings. ``recall`` is the minimum probability of finding each true neighbour; 1 scans every row."""

    n_trees: int = 64
    recall: float = 0.97
    seed: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.n_trees <= MAX_TREES and 0 < self.recall <= 1):
            raise ValueError(
                f"a forest has 1 to {MAX_TREES} trees and a recall above 0 and at most 1"
            )

    def has_met(self, cosine: float, depth: int) -> bool:
        """Return whether searching ``depth``-bit prefixes meets the recall target for this cosine similarity."""
        collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return (
            depth == 0 or (1 - collision_prob**depth) ** self.n_trees < 1 - self.recall
        )


def find_approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    forest: LshForestConfig = LshForestConfig(),
    rows_per_segment: int = ROWS_PER_SEGMENT,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding the query's own id.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and the cosine similarity as ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. Every row is indexed and no
    training is required. Scores are exact, in double precision, with ties broken by the smaller id. A query has fewer
    than ``k`` results only if there are too few candidates, so empty input produces no rows. Rows are dropped if the id
    is null or the vector is null, zero or has a null or non-finite element. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = materialize(
        _prepare_vectors(candidates, is_query=False).union(
            _prepare_vectors(queries, is_query=True)
        )
    )
    n_queries, width = rows.agg(
        count_if("is_query"), coalesce(F.max(size("embedding")), lit(1))
    ).first()

    @batch_udf("long")
    def compute_first_tree_key(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _compute_hash_keys(
                _rescale_vectors(vectors, width),
                _generate_hyperplanes(forest.seed, 1, width),
            )[:, 0]
        )

    segments = Segments(
        rows, [compute_first_tree_key("embedding"), "vec_id"], rows_per_segment
    )
    index_rows = segments.rows.filter("NOT is_query")
    query_rows = segments.rows.filter("is_query")

    def search(routed_queries: DataFrame) -> DataFrame:
        build_index = partial(LshForestIndex, forest=forest, width=width, k=k)
        return search_segments(
            index_rows,
            routed_queries,
            n_queries,
            build_index,
            "query_id long, vec_id long, score double",
        )

    matches = materialize(search(query_rows.withColumn("floor", lit(-1.0))))
    if segments.last:
        kth_score = when(count("*") == k, F.min("score")).alias("floor")
        min_scores = matches.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
        bounded_queries = query_rows.join(min_scores, "vec_id", "left").fillna(
            {"floor": -1.0}
        )
        other_segments = explode(array_remove(segments.every(), col("segment")))
        matches = matches.union(
            search(bounded_queries.withColumn("segment", other_segments))
        )
    return merge_top_k(matches, ["query_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours (e.g. from a forest with recall 1) present in ``approximate``."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(
        approximate.select(*join_keys, lit(1.0).alias("is_found")), join_keys, "left"
    )
    return joined.selectExpr("coalesce(avg(coalesce(is_found, 0)), 1D)").first()[0]


def _prepare_vectors(rows: DataFrame, is_query: bool) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid = rows.select(col("vec_id").cast("long"), "embedding").dropna()
    valid = valid.filter(is_finite & exists("embedding", lambda x: x != 0))
    return valid.groupBy("vec_id").agg(
        F.max("embedding").alias("embedding"), lit(is_query).alias("is_query")
    )


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert to doubles and scale by a power of two, which preserves cosines and avoids overflow when squaring."""
    matrix = to_padded_matrix(vectors, width, np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _generate_hyperplanes(seed: int, n_trees: int, width: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal(
        (n_trees * HASH_BITS, width), np.float32
    )


def _compute_hash_keys(vectors: np.ndarray, hyperplanes: np.ndarray) -> np.ndarray:
    """Return one key per vector and tree: the tree index followed by one sign bit per hyperplane."""
    n_trees = len(hyperplanes) // HASH_BITS
    key_bytes = np.empty((len(vectors), n_trees, 8), np.uint8)
    key_bytes[:, :, 0] = np.arange(n_trees)
    for start in range(0, len(vectors), _MATMUL_BATCH_ROWS):
        batch = slice(start, start + _MATMUL_BATCH_ROWS)
        sign_bits = vectors[batch].astype(np.float32) @ hyperplanes.T > 0
        key_bytes[batch, :, 1:] = np.packbits(sign_bits).reshape(
            len(sign_bits), n_trees, -1
        )
    return key_bytes.view(">i8")[:, :, 0].astype(np.int64)


class LshForestIndex:
    """LSH forest over one segment whose rows are sorted by ``vec_id``. ``n_scored`` counts the rows scored so far."""

    def __init__(self, rows: pa.Table, forest: LshForestConfig, width: int, k: int):
        self.forest = forest
        self.width = width
        self.k = k
        self.n_scored = 0
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _rescale_vectors(rows["embedding"], width)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.hyperplanes = _generate_hyperplanes(forest.seed, forest.n_trees, width)
        hash_keys = _compute_hash_keys(self.vectors, self.hyperplanes).ravel()
        order = np.argsort(hash_keys)
        self.strings = hash_keys[order]
        self.rows = (order // forest.n_trees).astype(np.int32)

    def __call__(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's top matches. Its ``floor`` is a score already reached by ``k`` rows in another segment."""
        ids = queries["vec_id"].to_numpy()
        min_scores = queries["floor"].to_numpy()
        vectors = _rescale_vectors(queries["embedding"], self.width)
        rows, scores = zip(
            *map(
                self._nearest,
                ids,
                vectors,
                _compute_hash_keys(vectors, self.hyperplanes),
                min_scores,
            )
        )
        columns = [
            np.repeat(ids, [len(matches) for matches in rows]),
            self.ids[np.concatenate(rows)],
            np.concatenate(scores),
        ]
        return pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    def _nearest(
        self, query_id: int, query: np.ndarray, hash_keys: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, ...]:
        # In each tree, the longest prefix match is adjacent to the query key's insertion point.
        prev_starts = prev_ends = np.searchsorted(self.strings, hash_keys)
        max_depth = (
            HASH_BITS
            - int(
                (
                    self.strings.take([prev_starts - 1, prev_starts], mode="clip")
                    ^ hash_keys
                ).min()
            ).bit_length()
        )
        is_unvisited = self.ids != query_id
        query_norm = np.linalg.norm(query)
        top_rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        for depth in range(max_depth, -1, -1):
            suffix_mask = (1 << HASH_BITS - depth) - 1
            starts = np.searchsorted(self.strings, hash_keys & ~suffix_mask)
            ends = np.searchsorted(self.strings, hash_keys | suffix_mask, "right")
            candidates = self.rows[
                spread(
                    np.append(starts, prev_ends),
                    np.append(prev_starts - starts, ends - prev_ends),
                )
            ]
            candidates = np.unique(candidates[is_unvisited[candidates]])
            prev_starts = starts
            prev_ends = ends
            if len(candidates):
                is_unvisited[candidates] = False
                self.n_scored += len(candidates)
                # Sum row by row so that identical vectors get identical scores regardless of position.
                cosines = (self.vectors[candidates] * query).sum(axis=1) / (
                    self.norms[candidates] * query_norm
                )
                top_rows = np.append(top_rows, candidates)
                scores = np.append(scores, cosines)
                order = np.lexsort((top_rows, -scores))[: self.k]
                top_rows, scores = top_rows[order], scores[order]
            if self.forest.has_met(
                max(min_score, scores[-1]) if len(top_rows) == self.k else min_score,
                depth,
            ):
                break
        meets_min_score = np.maximum(scores, -1) >= min_score
        return top_rows[meets_min_score], scores[meets_min_score]
