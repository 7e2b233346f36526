"""All addresses and numbers in these tests are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import inline

from closecast.llm import pii, sequence_tagger
from closecast.llm.pii import (
    OVERLAP,
    WINDOW,
    CandidateSpan,
    find_pii,
    mask_personal_data,
    resolve_overlaps,
)
from closecast.llm.pii_rules import Span, rule_spans
from closecast.llm.pii_training import fit_tagger
from closecast.llm.queries import read_table
from closecast.llm.sequence_tagger import SequenceTagger
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from tests.support import SMALL

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_rule_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in value if char.isdigit()]
        if kind == "card":
            luhn_digits = "".join(
                str(digit * (1 + position % 2))
                for position, digit in enumerate(reversed(digits))
            )
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def fill_template(template: str, rng: Random) -> str:
    return re.sub(
        "[#~]",
        lambda match: (
            str(rng.randrange(10)) if match[0] == "#" else generate_text(rng, 1)
        ),
        template,
    )


def with_check_digit(number: str, offset: int = 0) -> str:
    payload = re.sub("[^0-9]", "", number)[:-1]
    check_digit = next(
        digit for digit in range(10) if plain_rule_spans(f"{payload}{digit}")
    )
    return f"{number[:-1]}{(check_digit + offset) % 10}"


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(13)
    templates = [
        "~.##@mail#.example.com",
        "1##.##.#.1##",
        "4###############",
        "+1 (###) 555-####",
        "4.0",
        "a#f##e#c",
    ]
    texts = [
        f"{generate_text(rng, 20)} {fill_template(rng.choice(templates), rng)} {generate_text(rng, 20)}"
        for _ in range(900)
    ]
    return fit_tagger(documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))


def test_rules_match_reference_patterns():
    rng = Random(14)
    parts = [*"aé@..- ()0", "@b.c", "+1", "25", "256", "1.2", "4111 1111", "11111111"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    expected = list(map(plain_rule_spans, texts))
    assert {
        span[0] for spans in expected for span in spans
    } == REFERENCE_PATTERNS.keys()
    assert list(map(rule_spans, texts)) == expected


def test_rules_handle_long_character_runs():
    assert rule_spans("a" * 500_000 + " @ " + "7" * 500_000) == []
    assert rule_spans("0" * 9000 + "1.2.3.4") == [("ip", 0, 9007)]


@pytest.fixture
def random_tagger():
    tagger = SequenceTagger(n_kinds=1)
    rng = np.random.default_rng(15)
    for weights in tagger.weights.values():
        weights += rng.normal(0, 0.5, weights.shape).astype(np.float32)
    tagger.weights["bias"][:] = 0
    return tagger


def test_gradients_match_finite_differences(random_tagger):
    rng = np.random.default_rng(16)
    windows = rng.integers(0, 130, (5, 2))
    tags = np.array([[0, 1, 2, 2, 0], [2, 0, 1, 1, 2]]).T
    _, gradients = random_tagger.loss_and_gradients(windows, tags)
    for name, weights in random_tagger.weights.items():
        direction = rng.normal(0, 1e-3, weights.shape).astype(np.float32)
        losses = []
        for sign in (1, -1):
            random_tagger.weights[name] = weights + sign * direction
            losses.append(random_tagger.loss_and_gradients(windows, tags)[0])
        random_tagger.weights[name] = weights
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradients[name] * direction).sum(), rel=0.01, abs=1e-6
        ), name


@pytest.mark.parametrize("has_fast_tanh", [True, False])
def test_decoding_and_training_hidden_states_match(monkeypatch, has_fast_tanh):
    monkeypatch.setattr(sequence_tagger, "_HAS_FAST_TANH", has_fast_tanh)
    network = SequenceTagger(2)
    windows = np.random.default_rng(19).integers(0, 130, (WINDOW, 5))
    for state, step in zip(
        network._states(windows), network._steps(windows), strict=True
    ):
        np.testing.assert_allclose(state, step.state, atol=1e-5)


def test_viterbi_finds_most_likely_path(random_tagger):
    windows = np.random.default_rng(17).integers(0, 130, (4, 12))
    decoded = {
        window_index: tuple(tags)
        for window_index, tags, _ in random_tagger.decode(windows)
    }
    assert decoded
    for window_index in range(windows.shape[1]):
        paths = list(product(range(3), repeat=4))
        losses = [
            random_tagger.loss_and_gradients(
                windows[:, [window_index]], np.array([path]).T
            )[0]
            for path in paths
        ]
        assert np.exp(-np.array(losses)).sum() == pytest.approx(1)
        assert decoded.get(window_index, (0, 0, 0, 0)) == paths[np.argmin(losses)]


def test_resolve_overlaps_merges_truncated_spans_and_maximizes_total_score():
    text = with_check_digit("201-555-0100 202-555") + "-0101 and 203-555-0102"
    phone_spans = [CandidateSpan(0, 12, "phone", 3, False)]
    phone_spans += [
        CandidateSpan(13, 20, "phone", 2, True),
        CandidateSpan(17, 25, "phone", 3, True),
    ]
    spans_overlapping_rule = [CandidateSpan(30, 42, "phone", 9, False)]
    for score, expected in (
        (5, [("phone", 0, 12), ("phone", 13, 25)]),
        (7, [("card", 0, 20)]),
    ):
        candidates = [
            CandidateSpan(0, 20, "card", score, False),
            *phone_spans,
            *spans_overlapping_rule,
        ]
        assert resolve_overlaps(text, candidates, [Span("phone", 34, 42)]) == expected


def test_tagger_detects_trained_formats_across_window_boundaries(spark, tagger):
    rng, rows, expected = Random(18), [], set()
    templates = {"(###) 555-####": "phone", "###-555-####": "phone"}
    templates |= {"####.####.####.####": "card", "~[at]example.com": "email"}
    for start in [*range(WINDOW - OVERLAP - 25, WINDOW + 5), 400_000]:
        template = rng.choice(list(templates))
        value = fill_template(template, rng)
        value = with_check_digit(value) if templates[template] == "card" else value
        rows.append(
            (
                start,
                f"{generate_text(rng, start)[: start - 1]} {value} {generate_text(rng, 30)}",
            )
        )
        expected.add((start, templates[template], start, start + len(value), False))
    non_pii_values = [
        "2024-05-17",
        "12:30:45",
        "1999",
        "3.14.1",
        "$1,250.00",
        "999.1.1.1",
        "",
    ]
    rows += [
        (-1, f"{generate_text(rng, 80)} {value} {generate_text(rng, 80)}")
        for value in non_pii_values
    ]
    actual = set(
        to_multiset(
            find_pii(documents(spark, rows), tagger).select("doc_id", inline("spans"))
        )
    )
    assert len(actual & expected) >= 0.9 * len(actual | expected)
    assert not [span for span in actual if span[0] == -1]


def test_detects_held_out_phone_formats_in_sample_documents(spark):
    # Apart from the listed formats, training numbers use a single separator type and no brackets.
    trained, held_out = ["(###) ###-####", "###-###-####", "###.###.####"], [
        "###/###-####",
        "(0##) ## ## ####",
    ]
    rng = Random(28)
    docs_df = read_table(spark, SMALL, "documents")
    rows = []
    expected = {}
    tokenized_texts = [
        row.text.split(" ")
        for row in docs_df.sort("doc_id").filter("n_chars > 600").collect()
    ]
    for doc_id, template in enumerate((trained + held_out) * 100):
        value = fill_template(template, rng)
        tokens = rng.choice(tokenized_texts)
        prefix = " ".join(tokens[: rng.randint(1, 70)]) + " "
        rows.append((doc_id, f"{prefix}{value} {' '.join(tokens[70:90])}"))
        expected.setdefault(template, set()).add(
            (doc_id, "phone", len(prefix), len(prefix + value), False)
        )
    actual = set(
        to_multiset(
            find_pii(documents(spark, rows), fit_tagger(docs_df)).select(
                "doc_id", inline("spans")
            )
        )
    )
    recalls = {
        template: len(spans & actual) / 100 for template, spans in expected.items()
    }
    assert (
        min(map(recalls.get, trained)) >= 0.9 and min(map(recalls.get, held_out)) >= 0.8
    ), recalls


def test_windowed_decoding_matches_full_text_decoding(tagger, monkeypatch):
    rng = Random(29)
    templates = ["(###) 555-####", "~.##@mail#.example.com", "1##.##.#.1##"]
    parts = [
        f"{generate_text(rng, rng.randint(5, 60))} {fill_template(rng.choice(templates), rng)}"
        for _ in range(200)
    ]
    texts = [
        " ".join([*parts[start : start + 10], "end"]) for start in range(0, 200, 10)
    ]

    def predict_spans():
        candidates = pii.predict_candidate_spans(tagger, texts)
        return {
            (row, span)
            for row in candidates
            for span in resolve_overlaps(texts[row], candidates[row], [])
        }

    windowed_spans = predict_spans()
    monkeypatch.setattr(pii, "WINDOW", max(map(len, texts)))
    assert windowed_spans == predict_spans() and len(windowed_spans) > 180


def test_learns_labelled_ip_format_rejected_by_ip_pattern(spark):
    rng = Random(30)
    texts = [
        f"{generate_text(rng, 20)[:19]} {fill_template('2001:db8::####', rng)} {generate_text(rng, 9)}"
        for _ in range(220)
    ]
    rows = [(doc_id, text, [("ip", 20, 34)]) for doc_id, text in enumerate(texts)]
    docs_df = documents(
        spark,
        rows,
        "doc_id long, text string, marked array<struct<kind: string, start: int, end: int>>",
    )
    result_df = find_pii(
        docs_df.filter("doc_id < 20"),
        fit_tagger(docs_df.filter("doc_id >= 20"), "marked", n_steps=80),
    )
    assert to_multiset(result_df.select("spans")) == to_multiset(
        [([("ip", 20, 34, False)],)] * 20
    )


def test_does_not_mask_card_numbers_with_invalid_checksum(spark, tagger):
    rng = Random(27)
    templates = ["4###############", "4### #### #### ####", "4###.####.####.####"] * 10
    numbers = [
        with_check_digit(fill_template(template, rng), rng.randint(1, 9))
        for template in templates
    ]
    rows = [
        (doc_id, f"{generate_text(rng, 20)} {number} {generate_text(rng, 20)}")
        for doc_id, number in enumerate(numbers)
    ]
    assert to_multiset(
        mask_personal_data(documents(spark, rows), tagger).select("doc_id", "text")
    ) == to_multiset(rows)


def test_learns_labelled_phone_format_missed_by_all_patterns(spark):
    rng = Random(25)
    texts = [
        f"{generate_text(rng, 20)[:19]} {fill_template('0##/#######', rng)} {generate_text(rng, 9)}"
        for _ in range(220)
    ]
    rows = [(doc_id, text, [("phone", 20, 31)]) for doc_id, text in enumerate(texts)]
    docs_df = documents(
        spark,
        rows,
        "doc_id long, text string, marked array<struct<kind: string, start: int, end: int>>",
    )
    tagger = fit_tagger(docs_df.filter("doc_id >= 20"), "marked", n_steps=120)
    assert to_multiset(
        find_pii(docs_df.filter("doc_id < 20"), tagger).select("spans")
    ) == to_multiset([([("phone", 20, 31, False)],)] * 20)


def test_masking_changes_only_texts_with_pii(spark, tagger):
    rows = [
        (1, "🙂 mail jo@example.org or +1 4222222222222 at 10.0.0.1.", 0),
        *((*row, -1) for row in EDGE_CASE_ROWS),
    ]
    docs_df = documents(spark, rows, "doc_id long, text string, n_chars long")
    masked_df = mask_personal_data(docs_df, tagger)
    assert masked_df.dtypes == docs_df.dtypes
    expected = "🙂 mail <EMAIL> or <PHONE> at <IP>."
    assert to_multiset(masked_df.select("doc_id", "text", "n_chars")) == to_multiset(
        [(1, expected, len(expected)), *rows[1:]]
    )


def test_returns_only_rule_matches_without_training_data(spark):
    tagger = fit_tagger(documents(spark, []))
    assert not find_pii(documents(spark, []), tagger).collect()
    result_df = find_pii(documents(spark, [(1, "é 1.2.3.4"), *EDGE_CASE_ROWS]), tagger)
    assert to_multiset(result_df) == to_multiset(
        [(1, [("ip", 2, 9, True)]), *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS)]
    )
