"""Mine (anchor, positive, hard negative) triplets for training an embedding model.

Candidates are sorted by label and split into segments, each indexed with a cover tree. For each anchor, the segments
containing its label are searched for positives. A single pass over all segments then finds the negatives for all of
those positives. Results are exact. Pruning depends on the data and has little effect without cluster structure.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    forall,
    sequence,
    size,
    struct,
)

from closecast.functions.arrays import to_vector
from closecast.llm.cover_tree import MAX_SCORE, CoverTree
from closecast.llm.rows import broadcast_if_small
from closecast.llm.segments import (
    SearchFn,
    Segments,
    merge_top_k,
    to_padded_matrix,
    search_segments,
)
from closecast.runtime import run_in_parallel, materialize

ROWS_PER_SEGMENT = 8192

_RESULT_COLUMNS = ("anchor_id", "window_id", "window_score", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and the negative score range as percentages of the positive score."""

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives) < 1
            or self.min_percent > self.max_percent
        ):
            raise ValueError(f"invalid mining settings: {self}")

    def window(self, positive_score: int) -> Sequence[int]:
        """Return the inclusive integer bounds on a negative's score."""
        bounds = (
            -(-self.min_percent * positive_score // 100),
            self.max_percent * positive_score // 100,
        )
        return [min(max(bound, -MAX_SCORE), MAX_SCORE) for bound in bounds]


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    config: MiningConfig = MiningConfig(),
    rows_per_segment: int = ROWS_PER_SEGMENT,
) -> DataFrame:
    """Find the top positives for each anchor and the hard negatives for each positive.

    Returns ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Both inputs need an integer ``vec_id``, a ``label`` and an integer ``vector``; other columns are ignored. Candidates
    are ranked by descending inner product with the anchor, with ties broken by the smaller id. Positives are the top
    rows with the anchor's label and a different id. Negatives are the top rows with a different label whose scores fall
    within the positive's inclusive score window. A positive with no negatives, such as one with a negative score,
    produces no rows. Empty input also produces no rows.

    Rows with a null id, label, vector or vector element are dropped. Rows are deduplicated by id, keeping the greatest
    (label, vector). Shorter vectors are zero-padded. Scores that overflow 64 bits are clamped to the range of a long.
    """
    anchors, candidates = run_in_parallel(
        anchors.sparkSession,
        lambda: _prepare_vectors(anchors),
        lambda: _prepare_vectors(candidates),
    )
    segments = Segments(candidates, ["label", "vec_id"], rows_per_segment)
    n_anchors = anchors.count()
    width = anchors.union(candidates).agg(F.max(size("vector"))).first()[0] or 0

    def search_top_k(
        queries: DataFrame,
        same_label: bool,
        window_fn: Callable[[int], Sequence[int]],
        k: int,
    ) -> DataFrame:
        def build_index(rows: pa.Table) -> SearchFn:
            return _build_range_search(rows, width, same_label, window_fn, k)

        matches = search_segments(
            segments.rows,
            queries,
            n_anchors,
            build_index,
            ", ".join(f"{name} long" for name in _RESULT_COLUMNS),
        )
        return merge_top_k(matches, ["anchor_id", "window_id"], k)

    segment_ranges = segments.rows.groupBy("label").agg(
        F.min("segment").alias("first"), F.max("segment").alias("last")
    )
    placeholder_windows = expr("array(named_struct('id', 0L, 'score', 0L))").alias(
        "windows"
    )
    positive_queries = anchors.join(
        broadcast_if_small(materialize(segment_ranges)), "label"
    ).select(
        *anchors.columns,
        placeholder_windows,
        explode(sequence("first", "last")).alias("segment"),
    )
    positives = search_top_k(
        positive_queries, True, lambda _: (-MAX_SCORE, MAX_SCORE), config.n_positives
    )

    windows_agg = collect_list(struct(col("vec_id").alias("id"), "score")).alias(
        "windows"
    )
    windows = (
        positives.groupBy("anchor_id")
        .agg(windows_agg)
        .withColumnRenamed("anchor_id", "vec_id")
    )
    negative_queries = anchors.join(windows, "vec_id").withColumn(
        "segment", explode(segments.every())
    )
    return search_top_k(
        negative_queries, False, config.window, config.n_negatives
    ).selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "window_score AS positive_score",
        "score AS negative_score",
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("long"), "label", col("vector").cast("array<long>")
    ).dropna()
    valid = typed.filter(forall("vector", lambda x: x.isNotNull()))
    deduplicated = valid.groupBy("vec_id").agg(
        F.max(struct("label", "vector")).alias("row")
    )
    return materialize(deduplicated.select("vec_id", "row.*"))


def _build_range_search(
    rows: pa.Table,
    width: int,
    same_label: bool,
    window_fn: Callable[[int], Sequence[int]],
    k: int,
) -> SearchFn:
    """Index one segment and return its search function.

    Each anchor has a ``windows`` list of (id, score) structs. ``window_fn`` maps each score to the range to search.
    """
    tree = CoverTree(to_padded_matrix(rows["vector"], width, np.int64))
    ids = to_vector(rows, "vec_id")
    labels = to_vector(rows, "label")

    def search(anchors: pa.RecordBatch) -> pa.RecordBatch:
        matches = []
        vectors = to_padded_matrix(anchors["vector"], width, np.int64)
        for anchor, vector in zip(
            anchors.select(["vec_id", "label", "windows"]).to_pylist(), vectors
        ):
            is_eligible = ((labels == anchor["label"]) == same_label) & (
                ids != anchor["vec_id"]
            )
            window_metadata = np.array(
                [
                    (anchor["vec_id"], window["id"], window["score"])
                    for window in anchor["windows"]
                ]
            )
            min_scores, max_scores = np.array(
                [window_fn(window["score"]) for window in anchor["windows"]]
            ).T
            window_indices, row_indices, scores = tree.highest(
                vector, min_scores, max_scores, is_eligible, k
            )
            matches.append(
                np.column_stack(
                    [window_metadata[window_indices], ids[row_indices], scores]
                )
            )
        return pa.record_batch(list(np.concatenate(matches).T), names=_RESULT_COLUMNS)

    return search
