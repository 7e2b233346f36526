"""Train the PII tagger on a bounded sample of labelled spans."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from closecast.llm.batches import as_list, map_batches
from closecast.llm.pii_rules import PII_KINDS, Span, is_plausible, generate_weak_labels
from closecast.llm.rows import stratified_sample
from closecast.llm.sequence_tagger import PADDING, SequenceTagger, encode_characters

SNIPPETS_PER_STRATUM = 1000
TRAINING_STEPS = 400

_CONTEXT = 56
_WINDOW = 72
_BATCH_WINDOWS = 64
_RATE = 0.03

# Augmentation templates: alternative formats for labelled numbers, and non-PII numbers as negatives. # is any digit.
_NUMBER_FORMATS = {
    "card": (
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+## ## #### ####",
        "+###########",
    ),
}
_NON_PII_FORMATS = "#### ###### ####-##-## ##/##/#### ##:##:## #.##.# $#,###.## ##.#% (####) ##-##".split()
_KEEP_ORIGINAL_PROBABILITY = {"email": 0.4, "ip": 1.0, "card": 0.4, "phone": 0.15}
_OBFUSCATED_AT_SIGNS = (" @ ", "[at]", "(at)", " [at] ", " (at) ")

_FORMAT_ALTERNATION = "|".join(
    f"(?P<{kind}>{'|'.join(map(re.escape, formats))})"
    for kind, formats in _NUMBER_FORMATS.items()
)
_FORMATTED_NUMBER_PATTERN = re.compile(
    rf"(?=[0-9(+])(?<!\w)(?:{_FORMAT_ALTERNATION})(?!\w)".replace(
        re.escape("#"), "[0-9]"
    )
)
_NUMBER_PATTERN = re.compile(r"[0-9@]\S*")
_OUTSIDE_TAG = "."


def fit_tagger(
    docs: DataFrame,
    spans: Column | str | None = None,
    snippets_per_stratum: int = SNIPPETS_PER_STRATUM,
    n_steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> SequenceTagger:
    """Train a tagger on ``text`` and its labelled ``spans``, an array of ``kind``, ``start`` and ``end``.

    Missing or null labels fall back to regex-based weak labels. Null and empty texts are ignored.

    Snippets are extracted around every span, around every non-PII number, and from the plain text of every document.
    Each PII kind is a stratum, as are the latter two. At most ``snippets_per_stratum`` per stratum are sampled by hash
    and collected to the driver. Training augments the spans with alternative formats, which lets the tagger generalise
    beyond the regexes that may have labelled them. If the supplied spans include a value that fails validation for its
    kind, such as an IPv6 address, validation is disabled for predictions of that kind. Without any text, the tagger
    stays untrained and predicts no spans.
    """
    labelled = docs.select(
        "text", lit(None).cast("array<int>") if spans is None else spans
    ).toDF("text", "spans")
    snippets = map_batches(
        labelled, _extract_snippets, "stratum string, text string, marks string"
    )
    hashed = snippets.distinct().withColumn(
        "draw", xxhash64("text", "marks", lit(seed))
    )
    sampled = stratified_sample(hashed, "stratum", snippets_per_stratum)
    strata = [
        list(rows)
        for _, rows in groupby(sorted(sampled.collect()), key=lambda row: row.stratum)
    ]
    tagger = _train_tagger(
        [[(row.text, row.marks) for row in rows] for rows in strata], n_steps, seed
    )
    if spans is not None:
        labelled_spans = (
            span
            for rows in strata
            for row in rows
            for span in _extract_complete_spans(row.text, row.marks)
        )
        tagger.unchecked_kinds = {
            kind for kind, value in labelled_spans if not is_plausible(kind, value)
        }
    return tagger


def _train_tagger(
    strata: Sequence[Sequence[tuple[str, str]]], n_steps: int, seed: int
) -> SequenceTagger:
    tagger = SequenceTagger(len(PII_KINDS), seed)
    rng = Random(seed)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        snippets = (rng.choice(rng.choice(strata)) for _ in range(_BATCH_WINDOWS))
        return tuple(
            np.stack(
                [_sample_augmented_window(*snippet, rng) for snippet in snippets],
                axis=-1,
            )
        )

    if strata:
        tagger.fit(sample_batch, n_steps, _RATE)
    return tagger


def _extract_complete_spans(text: str, labels: str) -> Iterator[tuple[str, str]]:
    """Return the kind and text of each span, skipping those that may be truncated at a snippet boundary."""
    runs = (
        run
        for run in re.finditer(r"([0-9])\1*", labels)
        if 0 < run.start() and run.end() < len(labels)
    )
    return ((PII_KINDS[int(run[1])], text[run.start() : run.end()]) for run in runs)


def _extract_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    snippet_type = pa.struct(dict.fromkeys(["stratum", "text", "marks"], pa.string()))
    for batch in batches:
        snippets = []
        for text, spans in zip(as_list(batch["text"]), batch["spans"].to_pylist()):
            if text:
                snippets += _split_into_snippets(
                    text,
                    (
                        _generate_labels(text)
                        if spans is None
                        else [Span(**span) for span in spans]
                    ),
                )
        yield pa.RecordBatch.from_struct_array(pa.array(snippets, snippet_type))


def _generate_labels(text: str) -> list[Span]:
    """Return the weak labels plus numbers in the alternative formats, which would otherwise be learned as non-PII."""
    return [
        *(
            Span(match.lastgroup, *match.span())
            for match in _FORMATTED_NUMBER_PATTERN.finditer(text)
        ),
        *generate_weak_labels(text),
    ]


def _split_into_snippets(
    text: str, spans: Sequence[Span]
) -> Iterator[tuple[str, str, str]]:
    """Yield each snippet's stratum, text and per-character labels (a ``PII_KINDS`` index or ``_OUTSIDE_TAG``)."""
    labels = bytearray(_OUTSIDE_TAG * len(text), "ascii")
    for kind, start, end in spans:
        labels[start:end] = str(PII_KINDS.index(kind)).encode() * len(labels[start:end])
    labels = labels.decode()
    centres = [(kind, (start + end) // 2) for kind, start, end in spans]
    non_pii_numbers = (
        match
        for match in _NUMBER_PATTERN.finditer(text)
        if labels[match.start()] == _OUTSIDE_TAG
    )
    centres += [("number", sum(match.span()) // 2) for match in non_pii_numbers]
    for stratum, centre in [*centres, ("plain", zlib.crc32(text.encode()) % len(text))]:
        context = slice(max(centre - _CONTEXT, 0), centre + _CONTEXT)
        yield stratum, text[context], labels[context]


def _sample_augmented_window(text: str, labels: str, rng: Random) -> np.ndarray:
    """Randomly augment a snippet and return the encoded characters and BIO tags of a random window in it."""
    augmented, tags, start = "", [], 0
    for label, run in groupby(labels):
        end = start + len(list(run))
        if label == _OUTSIDE_TAG:
            part = _insert_non_pii_number(text[start:end], rng)
            tags += [0] * len(part)
        else:
            is_complete = 0 < start and end < len(text)
            part = (
                _randomise_format(PII_KINDS[int(label)], text[start:end], rng)
                if is_complete
                else text[start:end]
            )
            tags += [2 * int(label) + 1] + [2 * int(label) + 2] * (len(part) - 1)
        augmented, start = augmented + part, end
    offset = rng.randint(0, max(len(augmented) - _WINDOW, 0))
    window = np.array([encode_characters(augmented), tags], np.uint8)[
        :, offset : offset + _WINDOW
    ]
    return np.hstack(
        [
            window,
            np.tile(np.array([[PADDING], [0]], np.uint8), _WINDOW - window.shape[1]),
        ]
    )


def _fill_random_digits(template: str, rng: Random) -> str:
    return re.sub(
        "#+",
        lambda match: f"{rng.randrange(10 ** len(match[0])):0{len(match[0])}}",
        template,
    )


def _randomise_format(kind: str, value: str, rng: Random) -> str:
    if rng.random() < _KEEP_ORIGINAL_PROBABILITY[kind]:
        return value
    if kind == "email":
        address = rng.choice([value, re.sub(r"\.?[0-9]", "", value) or value])
        return address.replace("@", rng.choice(_OBFUSCATED_AT_SIGNS))
    template = (
        _random_phone_format(rng)
        if kind == "phone" and rng.random() < 0.6
        else rng.choice(_NUMBER_FORMATS[kind])
    )
    return _fill_random_digits(template, rng)


def _random_phone_format(rng: Random) -> str:
    """Generate a template of nine or more randomly grouped digits, so the model does not overfit to fixed formats."""
    max_group_size, groups = rng.choice([2, 3, 4, 4, 8]), ["#" * rng.randint(2, 4)]
    while len("".join(groups)) < 9:
        groups.append("#" * rng.randint(max(max_group_size - 1, 2), max_group_size))
    return rng.choice(" -./").join(groups)


def _insert_non_pii_number(text: str, rng: Random) -> str:
    words = text.split(" ")
    if len(words) > 3 and rng.random() < 0.3:
        words.insert(
            rng.randrange(2, len(words) - 1),
            _fill_random_digits(rng.choice(_NON_PII_FORMATS), rng),
        )
    return " ".join(words)
