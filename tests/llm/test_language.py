from random import Random

import numpy as np
import pytest

from closecast.llm.language import (
    LanguageModel,
    NgramProfile,
    OneVsOneClassifier,
    identify_languages,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": ("en", "de", "og", "er", "til", "af", "hv"),
    "nb": ("en", "de", "og", "er", "til", "av", "kk"),
    "sv": ("en", "de", "och", "är", "til", "av", "tt"),
    "es": ("de", "la", "que", "os", "ción", "ñ"),
    "pt-BR": ("de", "da", "que", "os", "ção", "nh"),
    "zh": ("的", "是", "不", "了", "在"),
}


@pytest.fixture(scope="module")
def rows():
    rng = Random(11)
    languages = rng.choices(list(SYLLABLES), weights=[10, 1, 1, 1, 1, 1], k=1200)
    return [
        (doc_id, generate_text(rng, rng.randint(10, 80), SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    invalid_rows = [
        (1, None, "fi"),
        (2, "123", "fi"),
        (3, "no language", None),
        rows[0],
    ]
    return LanguageModel.fit(
        documents(spark, rows[:900] + invalid_rows, LABELLED_SCHEMA),
        examples_per_language=100,
    )


def test_pairwise_language_classifiers_are_trained_only_within_families(model):
    assert model.families.names == ["germanic", "romance", "zh"]
    assert {
        family: len(classifier.duels) for family, classifier in model.languages.items()
    } == {"germanic": 3, "romance": 1, "zh": 0}


def test_identifies_language_of_held_out_texts(spark, rows, model):
    predictions = identify_languages(
        documents(spark, (row[:2] for row in rows[900:])), model
    ).collect()
    assert (
        np.mean([row.lang_pred == rows[row.doc_id][2] for row in predictions]) >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_long_text_is_not_truncated(model):
    rng = Random(12)
    text = (
        generate_text(rng, 15_000, SYLLABLES["es"])
        + " "
        + generate_text(rng, 150_000, SYLLABLES["sv"]).upper()
    )
    assert model.identify(text)[:2] == ("germanic", "sv")


def find_round_robin_winner(
    classifier: OneVsOneClassifier, profile: NgramProfile
) -> str:
    """Return the one-vs-one prediction using dense vectors and the full pairwise margin matrix."""
    vector = np.zeros(classifier.weights.shape[1])
    margins = np.diag([np.inf] * len(classifier.names))
    vector[profile.features] = profile.values
    for (i, j), weights in zip(classifier.duels, classifier.weights):
        margins[i, j], margins[j, i] = weights @ vector, -weights @ vector
    return min(zip(-(margins > 0).sum(axis=1), -margins.min(axis=1), classifier.names))[
        2
    ]


def test_predictions_match_round_robin_reference_for_mixed_and_long_texts(spark, model):
    rng = Random(13)
    mixtures = [sum(rng.sample(list(SYLLABLES.values()), 3), ()) for _ in range(200)]
    texts = [
        generate_text(rng, 100_000 if i == 0 else 8, syllables)
        for i, syllables in enumerate(mixtures)
    ]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        profile = NgramProfile.of(texts[row.doc_id])
        family = find_round_robin_winner(model.families, profile)
        assert (row.family, row.lang_pred) == (
            family,
            find_round_robin_winner(model.languages[family], profile),
        )


@pytest.mark.parametrize(("margins", "winner"), [([1, -3, 2], "b"), ([1, -1, 1], "a")])
def test_breaks_vote_ties_by_highest_minimum_margin_then_name(margins, winner):
    classifier = OneVsOneClassifier(dict.fromkeys("abc", []), seed=0)
    classifier.weights[:, 0] = margins
    assert classifier.winner(NgramProfile(np.array([0]), np.ones(1)))[0] == winner


def test_only_texts_without_letters_are_undetermined(spark, model):
    edge_cases = [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 €"), (2, "ª")]
    predictions = identify_languages(documents(spark, edge_cases), model).collect()
    assert to_multiset(row[:1] for row in predictions) == to_multiset(
        row[:1] for row in edge_cases
    )
    undetermined = to_multiset(
        (row.doc_id, row.score) for row in predictions if row.lang_pred not in SYLLABLES
    )
    assert undetermined == to_multiset(
        (doc_id, 0) for doc_id in (9001, 9002, 9003, None, 1)
    )


def test_handles_empty_inputs_and_single_language(spark):
    empty_model = LanguageModel.fit(documents(spark, [], LABELLED_SCHEMA))
    assert empty_model.identify("some words") == ("und", "und", 0)
    assert not identify_languages(documents(spark, []), empty_model).collect()
    assert LanguageModel.fit(
        documents(spark, [(1, "hej", "sv")], LABELLED_SCHEMA)
    ).identify("x") == ("germanic", "sv", 1)
