"""Two-stage language identification with one-vs-one linear SVMs: predict the family, then the language within it."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, row_number, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from closecast.llm.batches import (
    as_list,
    batch_udf,
    limit_arrow_batch_size,
    map_batches,
)
from closecast.llm.learning import sigmoid
from closecast.llm.rows import stratified_sample

UNDETERMINED = "und"

# ISO 639-1 codes of related languages with similar orthography. Any unlisted language is its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

EXAMPLES_PER_LANGUAGE = 1000
MAX_EXAMPLES = 20_000

_FEATURE_BITS = 14
N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_CHARACTERS_PER_CHUNK = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Augment each example with excerpts of these lengths so that the SVMs also train on texts as short as titles.
_EXCERPT_LENGTHS = (8, 16, 48)

_EPOCHS, _COST = 8, 2.0

# Maps a margin of 1, the training target for every example, to 98% confidence.
_MARGIN_SLOPE = 4.0

_EXAMPLES_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "lang": pa.string(),
        "features": pa.list_(pa.int16()),
        "shares": pa.list_(pa.float32()),
    }
)


class NgramProfile(NamedTuple):
    """Sparse unit vector holding the square roots of a text's relative frequencies of hashed character n-grams."""

    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, text: str) -> NgramProfile:
        """Build a case-insensitive profile, treating Latin-1 digits and symbols as word separators."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        in_word = (code_points >= 0xC0) | (
            (code_points >= ord("a")) & (code_points <= ord("z"))
        )
        code_points = np.where(in_word, code_points, np.uint32(ord(" ")))[
            in_word | np.append(True, in_word[:-1])
        ]
        counts = np.zeros(N_FEATURES, np.int64)
        for start in range(0, len(code_points), _CHARACTERS_PER_CHUNK):
            hashes = np.zeros(
                min(_CHARACTERS_PER_CHUNK, len(code_points) - start), np.uint32
            )
            for offset in range(start, start + _MAX_NGRAM_LENGTH):
                next_chars = code_points[offset : offset + _CHARACTERS_PER_CHUNK]
                hashes = (hashes[: len(next_chars)] + next_chars) * _HASH_MULTIPLIER
                counts += np.bincount(
                    hashes >> (32 - _FEATURE_BITS), minlength=N_FEATURES
                )
        features = np.flatnonzero(counts > 0)
        return cls(features, np.sqrt(counts[features] / counts.sum(), dtype=np.float32))


def fit_svm(
    profiles: Sequence[NgramProfile], labels: Sequence[int], seed: int
) -> np.ndarray:
    """Fit a linear SVM with hinge loss by dual coordinate descent and return its weights. Labels are +1 or -1."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(N_FEATURES, np.float32)
    duals = [0.0] * len(profiles)
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(profiles)).tolist():
            features, values = profiles[row]
            dual = min(
                max(
                    duals[row]
                    + 1
                    - labels[row] * float(weights.take(features) @ values),
                    0.0,
                ),
                _COST,
            )
            if dual != duals[row]:
                weights[features] += (dual - duals[row]) * labels[row] * values
                duals[row] = dual
    return weights


class OneVsOneClassifier:
    """One SVM per pair of classes. Predicts by vote count, breaking ties by highest minimum margin and then by name."""

    def __init__(self, examples: Mapping[str, list[NgramProfile]], seed: int):
        self.names = sorted(examples)
        self.duels = list(combinations(range(len(self.names)), 2))
        self.weights = np.zeros((len(self.duels), N_FEATURES), np.float32)
        for pair_index, pair in enumerate(self.duels):
            positives, negatives = (
                examples[self.names[class_index]] for class_index in pair
            )
            self.weights[pair_index] = fit_svm(
                positives + negatives,
                [1] * len(positives) + [-1] * len(negatives),
                seed,
            )

    def winner(self, profile: NgramProfile) -> tuple[str, float]:
        """Return the predicted class and a confidence based on its smallest pairwise margin."""
        votes = [0] * len(self.names)
        min_margins = [np.inf] * len(self.names)
        margins = self.weights.take(profile.features, axis=1) @ profile.values
        for (first, second), margin in zip(self.duels, margins.tolist()):
            votes[first if margin >= 0 else second] += 1
            min_margins[first], min_margins[second] = min(
                min_margins[first], margin
            ), min(min_margins[second], -margin)
        best = max(
            range(len(self.names)),
            key=lambda class_index: (votes[class_index], min_margins[class_index]),
        )
        return self.names[best], float(sigmoid(_MARGIN_SLOPE * min_margins[best]))


@dataclass(frozen=True)
class LanguageModel:
    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
        examples_per_language: int = EXAMPLES_PER_LANGUAGE,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on deduplicated ``text`` and ``lang`` pairs, ignoring rows with a null language or no letters.

        Samples at most ``examples_per_language`` texts per language and ``max_examples`` in total, by hash and
        round-robin across languages. Only their n-gram profiles are collected to the driver.
        """
        sampled = _sample_examples(
            labelled_docs, examples_per_language, max_examples, seed
        )
        examples = (
            map_batches(
                sampled, _featurize_examples, from_arrow_schema(_EXAMPLES_SCHEMA)
            )
            .toArrow()
            .sort_by("draw")
        )

        language_to_family = {
            language: family
            for family, languages in families.items()
            for language in languages
        }
        by_family, by_language = {}, {}
        for language, features, feature_values in zip(
            examples["lang"].to_pylist(), examples["features"], examples["shares"]
        ):
            family = language_to_family.get(
                re.split("[-_]", language.lower())[0], language
            )
            profile = NgramProfile(
                features.values.to_numpy(), feature_values.values.to_numpy()
            )
            by_family.setdefault(family, []).append(profile)
            by_language.setdefault(family, {}).setdefault(language, []).append(profile)
        return cls(
            OneVsOneClassifier(by_family, seed),
            {
                name: OneVsOneClassifier(profiles, seed)
                for name, profiles in by_language.items()
            },
        )

    def identify(self, text: str | None) -> tuple[str, str, float]:
        """Return the predicted family and language of the whole text, with a confidence between 0 and 1."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, UNDETERMINED, 0.0
        profile = NgramProfile.of(text)
        family, family_confidence = self.families.winner(profile)
        language, language_confidence = self.languages[family].winner(profile)
        return family, language, family_confidence * language_confidence


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``family``, ``lang_pred`` and ``score`` for every row, including duplicates and null ids.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model had no training
    examples. Empty input produces no rows. Other columns are ignored regardless of their names.
    """
    result_type = pa.struct(
        {"family": pa.string(), "lang_pred": pa.string(), "score": pa.float64()}
    )

    @batch_udf("family string, lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array([model.identify(text) for text in as_list(texts)], result_type)

    return (
        limit_arrow_batch_size(docs)
        .select("doc_id", identify("text").alias("found"))
        .select("doc_id", "found.*")
    )


def _sample_examples(
    labelled_docs: DataFrame, examples_per_language: int, max_examples: int, seed: int
) -> DataFrame:
    valid = labelled_docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid = valid.select(
        xxhash64("text", "lang", lit(seed)).alias("draw"), "lang", "text"
    )
    sampled = stratified_sample(
        valid.select("lang", "draw").distinct(), "lang", examples_per_language
    )
    ranked = sampled.withColumn(
        "turn", row_number().over(Window.partitionBy("lang", "lot").orderBy("draw"))
    )
    selected = ranked.orderBy("turn", "draw").limit(max_examples)
    return valid.join(broadcast(selected), "draw", "left_semi").distinct()


def _sample_excerpts(text: str, rng: np.random.Generator) -> list[str]:
    """Sample short excerpts at word boundaries, keeping those that contain a letter."""
    starts = [
        text.rfind(" ", 0, end) + 1
        for end in rng.integers(len(text), size=len(_EXCERPT_LENGTHS))
    ]
    excerpts = (
        text[start : start + length].rsplit(" ", 1)[0]
        for start, length in zip(starts, _EXCERPT_LENGTHS)
    )
    return [excerpt for excerpt in excerpts if any(map(str.isalpha, excerpt))]


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = []
        for row in batch.to_pylist():
            for text in (
                row["text"],
                *_sample_excerpts(row["text"], np.random.default_rng(abs(row["draw"]))),
            ):
                features, values = NgramProfile.of(text)
                examples.append(
                    row | {"features": features.astype(np.int16), "shares": values}
                )
        yield pa.RecordBatch.from_pylist(examples, _EXAMPLES_SCHEMA)
