from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import avg, size

from closecast.llm import nearest
from closecast.llm.nearest import quantize, top_inner_products
from tests.llm.corpus import to_multiset, documents

VECTORS_SCHEMA = "vec_id long, vector array<long>"
INT64_MAX = 2**63 - 1


def find_nearest_brute_force(queries: dict, data: dict, k: int):
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(map(mul, query, vector))
            for vec_id, vector in data.items()
            if vec_id != query_id
        }
        scores = {
            vec_id: max(-INT64_MAX, min(score, INT64_MAX))
            for vec_id, score in scores.items()
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def search(spark, data: dict, **options):
    """Return the operator's results and the brute-force results, using every tenth id as a query."""
    df = documents(spark, data.items(), VECTORS_SCHEMA)
    result_df = top_inner_products(df.filter("vec_id % 10 = 0"), df, 5, **options)
    return to_multiset(result_df), to_multiset(
        find_nearest_brute_force(
            {vec_id: vector for vec_id, vector in data.items() if vec_id % 10 == 0},
            data,
            5,
        )
    )


def test_search_on_clustered_data_is_exact_and_routes_to_few_groups(spark, monkeypatch):
    rng = np.random.default_rng(21)
    points = rng.normal(size=(12, 8))[rng.integers(12, size=2400)] + rng.normal(
        0, 0.04, (2400, 8)
    )
    data = dict(
        enumerate(
            (1000 * points / np.linalg.norm(points, axis=1, keepdims=True))
            .astype(int)
            .tolist()
        )
    )
    materialized_dfs = []
    original_materialize = nearest.materialize
    monkeypatch.setattr(
        nearest,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    actual, expected = search(
        spark, data, n_pivots=48, queries_per_group=20, rows_per_slice=200
    )
    assert actual == expected
    (routed_df,) = (df for df in materialized_dfs if "groups" in df.columns)
    assert routed_df.agg(avg(size("groups"))).first()[0] < 4


def test_search_is_exact_with_ties_duplicate_vectors_and_mixed_lengths(spark):
    rng = np.random.default_rng(22)
    vectors = (
        rng.integers(-2, 3, (900, 4)) * rng.choice([1, 1, 50], (900, 1))
    ).tolist()
    data = {
        vec_id - 100: [3, 3, 0, 1] if vec_id % 3 == 0 else vector
        for vec_id, vector in enumerate(vectors)
    }
    data |= {1000: [0, 0, 0, 0], 1010: [], 1020: [7], 1030: [1, 1, 1, 1, 9, 9]}
    actual, expected = search(
        spark, data, n_pivots=16, queries_per_group=8, rows_per_slice=300
    )
    assert actual == expected


def test_handles_fewer_than_k_rows_and_scores_beyond_double_precision(spark):
    actual, expected = search(
        spark, {0: [2**30, 1], 1: [2**30, 2], 2: [2**30, 3], 10: [2**62, 0]}
    )
    assert actual == expected


def test_ignores_invalid_and_duplicate_rows(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, [0.0, 0.0]),
        (None, [1.0, 1.0]),
        (2, None),
    ]
    rows += [(3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0])]
    vectors_df = quantize(
        documents(spark, rows, "vec_id long, embedding array<float>"), 256
    )
    assert to_multiset(top_inner_products(vectors_df, vectors_df, 5)) == to_multiset(
        [(0, 1, 1, 127 * 256), (1, 1, 0, 127 * 256)]
    )


@pytest.mark.parametrize(
    "queries, data",
    [([], []), ([(0, [1])], []), ([], [(0, [1])]), ([(0, [1])], [(0, [1])])],
)
def test_returns_no_rows_without_queries_or_candidates(spark, queries, data):
    assert not top_inner_products(
        documents(spark, queries, VECTORS_SCHEMA),
        documents(spark, data, VECTORS_SCHEMA),
        5,
    ).collect()
