from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closecast.llm import segments
from closecast.llm.cover_tree import BASE, MAX_SCORE, CoverTree
from closecast.llm.hard_negatives import MiningConfig, mine_hard_negatives
from closecast.llm.queries import training_triples
from tests.llm.corpus import to_multiset, documents
from tests.support import INF, NAN

VECTORS_SCHEMA = "vec_id long, label string, vector array<long>"


def make_clustered_vectors(n_rows: int, width: int = 16) -> np.ndarray:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, width)) * rng.uniform(30, 100, (40, 1))
    points = centres[rng.integers(40, size=n_rows)] + 6 * rng.normal(
        size=(n_rows, width)
    )
    return np.floor(points).astype(np.int64)


def mine_triplets_brute_force(
    rows: list[tuple], anchor_ids: range, config: MiningConfig
) -> list[tuple]:
    triplets = []
    for anchor_id, anchor_label, anchor in (
        row for row in rows if row[0] in anchor_ids
    ):
        ranked = sorted(
            (-int(np.dot(anchor, vector)), vec_id, label)
            for vec_id, label, vector in rows
        )
        positives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, label in ranked
            if label != anchor_label
        ]
        for positive_id, positive_score in positives[: config.n_positives]:
            hard_negatives = [
                row
                for row in negatives
                if config.min_percent * positive_score
                <= 100 * row[1]
                <= config.max_percent * positive_score
            ]
            for rank, (negative_id, negative_score) in enumerate(
                hard_negatives[: config.n_negatives], 1
            ):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return triplets


def test_cover_tree_satisfies_covering_and_separation_invariants():
    vectors = make_clustered_vectors(1500)
    tree = CoverTree(vectors, leaf_rows=8)
    scaled = vectors / tree.longest
    points = np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )[tree.rows]
    assert (
        sorted(tree.rows) == list(range(1500))
        and tree.sizes[tree.n_children == 0].sum() == 1500
    )
    for node, (start, size) in enumerate(zip(tree.starts, tree.sizes)):
        assert (points[start : start + size] @ points[start]).min() >= np.cos(
            tree.radii[node]
        )
        children = range(
            tree.first_children[node], tree.first_children[node] + tree.n_children[node]
        )
        assert all(tree.radii[child] < tree.radii[node] for child in children)
        for i, j in combinations(tree.starts[children], 2):
            assert points[i] @ points[j] < np.cos(tree.radii[node] / BASE - 1e-6)


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 10_000), st.integers(1, 120), st.integers(1, 4), st.integers(0, 9)
)
def test_score_window_search_matches_linear_scan(seed, n_rows, width, max_value):
    rng = np.random.default_rng(seed)
    vectors, query = (
        rng.integers(-max_value, max_value + 1, shape)
        for shape in ((n_rows, width), width)
    )
    lower_bounds, upper_bounds = rng.integers(-(max_value**2), max_value**2 + 1, (2, 3))
    is_eligible = rng.random(n_rows) < 0.8
    scores = vectors @ query
    ranked = [row for row in np.argsort(-scores, kind="stable") if is_eligible[row]]
    rows_by_window = [
        [row for row in ranked if low <= scores[row] <= high][:3]
        for low, high in zip(lower_bounds, upper_bounds)
    ]
    expected = [
        (window, row, scores[row])
        for window, rows in enumerate(rows_by_window)
        for row in rows
    ]
    assert sorted(
        zip(
            *CoverTree(vectors, leaf_rows=2).highest(
                query, lower_bounds, upper_bounds, is_eligible, 3
            )
        )
    ) == sorted(expected)


def test_prunes_nodes_outside_score_window():
    vectors = make_clustered_vectors(6000)
    tree = CoverTree(vectors)
    for query in vectors[:50]:
        self_score = query @ query
        tree.highest(
            query,
            np.array([self_score * 5 // 10]),
            np.array([self_score * 6 // 10]),
            np.ones(6000, bool),
            5,
        )
    assert tree.n_verified < 0.2 * 50 * 6000


@pytest.mark.parametrize(
    ("mining", "max_broadcast"),
    [(MiningConfig(), 1000), (MiningConfig(2, 7, 50, 110), 0)],
)
def test_triplets_match_brute_force_with_label_skew_and_duplicates(
    spark, monkeypatch, mining, max_broadcast
):
    monkeypatch.setattr(segments, "QUERIES_PER_LANE", 40)
    monkeypatch.setattr("closecast.llm.rows.MAX_BROADCAST_ROWS", max_broadcast)
    vectors = make_clustered_vectors(1500)
    labels = np.random.default_rng(4).choice([*"aaaabcdef"], 1500).tolist()
    vectors[::3] = vectors[0]
    rows = list(zip(range(1500), labels, vectors.tolist()))
    df = documents(spark, rows + rows[:99], VECTORS_SCHEMA)
    result_df = mine_hard_negatives(
        df.filter("vec_id % 20 = 0"), df, mining, rows_per_segment=250
    )
    expected = mine_triplets_brute_force(rows, range(0, 1500, 20), mining)
    assert len(expected) > 900 and to_multiset(result_df) == to_multiset(expected)


def test_handles_window_bounds_non_positive_scores_and_overflow(spark):
    rows = [
        (0, "a", [1]),
        (1, "a", [10, 7]),
        (2, "a", [0]),
        (3, "a", [-5]),
        (4, "a", [11]),
    ]
    rows += [
        (10 + i, "b", [score]) for i, score in enumerate([12, 10, 8, 7, 0, -4, -5])
    ]
    rows += [
        (20, "c", [0, 2**62]),
        (21, "c", [0, 4]),
        (22, "c", None),
        (23, None, [9]),
        (None, "b", [9]),
    ]
    df = documents(spark, rows, VECTORS_SCHEMA)
    assert to_multiset(
        mine_hard_negatives(
            df.filter("vec_id IN (0, 20, 22, 23)"), df, MiningConfig(n_negatives=2)
        )
    ) == to_multiset(
        [
            (0, 4, 1, 11, 11, 10),
            (0, 1, 1, 11, 10, 10),
            (0, 1, 2, 12, 10, 8),
            (0, 2, 1, 14, 0, 0),
            (0, 2, 2, 20, 0, 0),
            (20, 21, 1, 1, MAX_SCORE, MAX_SCORE),
        ]
    )


def test_handles_invalid_embeddings_and_empty_input(spark):
    schema = "vec_id long, label int, embedding array<float>"
    rows = [
        (0, 1, [1.0]),
        (1, 1, [0.5]),
        (2, 2, [0.45]),
        (3, 2, [0.5, NAN]),
        (4, 2, [0.5, None]),
        (5, 1, [INF]),
    ]
    assert to_multiset(training_triples(documents(spark, rows, schema))) == to_multiset(
        [(0, 1, 1, 2, 256 * 128, 256 * 115)]
    )
    assert not training_triples(documents(spark, [], schema)).collect()
