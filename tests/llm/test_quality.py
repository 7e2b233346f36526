import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from closecast.llm import random_indexing
from closecast.llm.learning import sigmoid
from closecast.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_temperature,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(rng: Random) -> str:
    """Generate synthetic text corrupted with symbols, uppercasing or repetition."""
    tokens = words(rng, rng.randint(30, 200))
    variants = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " ".join(tokens[:1] * len(tokens)),
    ]
    return rng.choice(variants)


@pytest.fixture(scope="module")
def rows():
    """Generate a corpus in which every third document is low quality."""
    rng = Random(8)
    return [
        (
            doc_id,
            (
                generate_text(rng, rng.randint(20, 300))
                if doc_id % 3
                else generate_low_quality_text(rng)
            ),
        )
        for doc_id in range(1200)
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(900)]
    labels += [
        labels[0],
        (1, None),
        (None, 0),
        (77_777, 0),
        (9001, 0),
        (9004, 1),
        (9005, 1),
        (9005, 0),
    ]
    return QualityModel.fit(
        documents(spark, rows + EDGE_CASE_ROWS),
        documents(spark, labels, LABELS_SCHEMA),
        max_examples=800,
    )


def test_classifies_held_out_documents(spark, rows, model):
    scored = score_quality(documents(spark, rows[900:]), model).collect()
    assert np.mean([row.predicted == (row.doc_id % 3 > 0) for row in scored]) >= 0.98
    assert np.mean([(row.score - (row.doc_id % 3 > 0)) ** 2 for row in scored]) < 0.02


def test_edge_case_rows_get_valid_probabilities(spark, model):
    scored = score_quality(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert to_multiset(row[:1] for row in scored) == to_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    scores = {row.doc_id: row.score for row in scored}
    assert scores[9001] == pytest.approx(scores[9002])


def test_filter_returns_high_quality_rows_unchanged(spark, rows, model):
    docs_df = documents(spark, rows[:30])
    filtered_df = drop_low_quality(docs_df, model)
    assert to_multiset(filtered_df) == to_multiset(docs_df.filter("doc_id % 3 > 0"))


def test_context_vectors_sum_neighbour_index_vectors(spark, rows, small_batches):
    sample_rows = rows[:40] + EDGE_CASE_ROWS
    dimensions = random_indexing.generate_index_dimensions(0)
    expected = np.zeros((random_indexing.N_SLOTS, random_indexing.DIMENSIONS))
    for _, text in sample_rows:
        slots, _ = random_indexing.hash_words_to_slots(pa.array([text], pa.string()))
        for position, slot in enumerate(slots):
            for neighbour in [
                *slots[max(position - 2, 0) : position],
                *slots[position + 1 : position + 3],
            ]:
                expected[slot, dimensions[:, neighbour]] += random_indexing.INDEX_SIGNS
    assert np.array_equal(
        random_indexing.compute_context_vectors(documents(spark, sample_rows), 0),
        expected,
    )


def test_long_text_is_pooled_without_truncation(model):
    texts = pa.array([generate_text(Random(9), 9000) + " again" * 40_000])
    vectors = model.vectors.table[random_indexing.hash_words_to_slots(texts)[0]].astype(
        float
    )
    similarities = [
        (vectors[:-lag] * vectors[lag:]).sum() / len(vectors) for lag in (1, 2)
    ]
    expected = [
        *vectors.mean(axis=0),
        *vectors.std(axis=0),
        *similarities,
        vectors.var(axis=0).sum(),
        np.log1p(49_000),
    ]
    assert model.vectors.pool(texts)[0] == pytest.approx(expected, abs=1e-3)


def test_scores_match_reference_forward_pass(spark, rows, model, small_batches):
    sample_rows = [*rows[:20], (20, generate_text(Random(9), 60_000))]
    network = model.network
    for row in score_quality(documents(spark, sample_rows), model).collect():
        inputs = (
            model.vectors.pool(pa.array([sample_rows[row.doc_id][1]]))[0]
            - network.centre
        ) / network.scale
        hidden_units = zip(
            network.weights["hidden"].T,
            network.weights["hidden_bias"],
            network.weights["output"],
        )
        logit = network.weights["output_bias"][0] + sum(
            w_out * math.tanh(sum(inputs * w) + b) for w, b, w_out in hidden_units
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-logit / model.temperature)), abs=1e-4
        )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(10)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_handles_empty_tables(spark):
    model = QualityModel.fit(documents(spark, []), documents(spark, [], LABELS_SCHEMA))
    assert not score_quality(documents(spark, []), model).collect()
    assert {
        row.score
        for row in score_quality(documents(spark, EDGE_CASE_ROWS), model).collect()
    } == {0.5}
