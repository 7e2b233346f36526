import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closecast.llm import queries, segments
from closecast.llm.batches import matrix_to_lists
from closecast.llm.hash_forest import (
    LshForestConfig,
    LshForestIndex,
    find_approximate_neighbours,
    measure_recall,
)
from tests.llm.brute_force import find_nearest_by_cosine
from tests.llm.corpus import to_multiset, documents
from tests.support import INF, NAN, SMALL

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def scattered(n_rows: int) -> np.ndarray:
    return np.random.default_rng(1).normal(size=(n_rows, 48))


def clustered(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    points = rng.normal(size=(n_rows // 20, 48))[
        np.arange(n_rows) // 20
    ] + 0.2 * rng.normal(size=(n_rows, 48))
    return rng.permutation(points * rng.uniform(0.1, 10, (n_rows, 1)))


def compute_recall(actual, expected) -> float:
    """Return recall, asserting that the results are complete, ranked in order and correctly scored."""
    true_scores, actual = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in expected
    }, sorted(map(tuple, actual))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    matched_scores = [
        (score, true_scores[query_id, neighbour_id])
        for query_id, _, neighbour_id, score in actual
        if (query_id, neighbour_id) in true_scores
    ]
    np.testing.assert_allclose(*zip(*matched_scores), atol=1e-14)
    return len(matched_scores) / len(expected)


@pytest.mark.parametrize("points", [scattered, clustered])
def test_recall_against_brute_force_over_many_segments_and_lanes(
    spark, monkeypatch, points
):
    monkeypatch.setattr(segments, "QUERIES_PER_LANE", 70)
    vectors = dict(enumerate(points(4000).tolist()))
    df = documents(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    result_df = find_approximate_neighbours(
        df.filter("vec_id % 20 = 0"), df, 5, rows_per_segment=900
    )
    expected = find_nearest_by_cosine(range(0, 4000, 20), vectors, 5)
    recall = compute_recall(result_df.collect(), expected)
    assert recall >= 0.97
    assert measure_recall(
        result_df, spark.createDataFrame(expected, result_df.schema)
    ) == pytest.approx(recall)


def test_recall_on_sample_embeddings(spark):
    table = pq.read_table(f"{SMALL}/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    expected = find_nearest_by_cosine(
        [vec_id for vec_id in vectors if vec_id % 50 == 0], vectors, 5
    )
    assert (
        compute_recall(queries.nearest_by_cosine(spark, SMALL).collect(), expected)
        >= 0.95
    )


@pytest.mark.parametrize(
    ("held", "floor"), [(slice(None), -1.0), (slice(100, 1000), 0.95)]
)
def test_search_stops_early_with_close_neighbours_or_high_score_floor(held, floor):
    table = pa.table(
        {
            "vec_id": np.arange(8000),
            "embedding": matrix_to_lists(clustered(8000)),
            "floor": [floor] * 8000,
        }
    )
    index = LshForestIndex(table[held], LshForestConfig(), 48, 5)
    index(table[:100].to_batches()[0])
    assert index.n_scored < 0.01 * 100 * len(index.ids)


def test_handles_many_duplicate_vectors_and_breaks_ties_by_smallest_id(
    spark, small_batches
):
    points = scattered(600)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = documents(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    result_df = find_approximate_neighbours(
        df.filter("vec_id % 20 = 0"),
        df,
        4,
        LshForestConfig(recall=1),
        rows_per_segment=50,
    )
    assert (
        compute_recall(
            result_df.collect(), find_nearest_by_cosine(range(0, 600, 20), vectors, 4)
        )
        == 1
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [1e300]),
        (3, [0.0, 1e-300]),
        (4, [-2.0, 0.0]),
        (4, [-9.0, 1.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [NAN, 1.0]),
        (10, [INF]),
        (None, [1.0]),
    ]
    df = documents(spark, valid_rows + invalid_rows, EMBEDDINGS_SCHEMA)
    result_df = find_approximate_neighbours(
        df.filter("vec_id NOT IN (2, 4) OR vec_id IS NULL"), df, 9
    )
    expected = [
        (1, 1, 2, 1.0),
        (1, 2, 3, 0.0),
        (1, 3, 4, -1.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
        (3, 3, 4, 0.0),
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    empty_df = documents(spark, [], EMBEDDINGS_SCHEMA)
    single_row_df = documents(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    for queries_df, data_df in (
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert not find_approximate_neighbours(queries_df, data_df, 5).collect()
