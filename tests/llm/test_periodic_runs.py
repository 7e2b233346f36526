from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closecast.llm.lyndon import compute_lyndon_groups, find_maximal_runs
from closecast.llm.periodic_runs import RepetitionConfig, collapse_runs, find_runs
from closecast.llm.queries import run_summaries
from tests.llm.brute_force import (
    collapsed,
    summarize_runs,
    find_periodic_runs_brute_force,
    split_on_whitespace,
)
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    get_final_plan,
    words,
)

# Strings over a small alphabet, built from short repeated substrings so that runs nest and overlap.
PIECES = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=4), st.integers(1, 5)),
    max_size=4,
)
STRINGS = st.lists(st.tuples(PIECES, st.integers(1, 4)), max_size=3).map(
    lambda blocks: [
        symbol
        for pieces, block_repeats in blocks
        for piece, piece_repeats in pieces * block_repeats
        for symbol in piece * piece_repeats
    ]
)


def generate_repetitive_text(rng: Random) -> str:
    parts = [
        words(rng, rng.randint(1, 5), ("la", "di")) * rng.randint(1, 6)
        for _ in range(6)
    ]
    return "".join(
        word + rng.choice([" ", "  ", "\n", "\t\r\n"])
        for part in parts
        for word in part
    )


@settings(max_examples=300, deadline=None)
@given(STRINGS)
def test_groups_rank_longest_lyndon_words_lexicographically(string):
    ends = [
        next(j for j in range(i + 1, len(string) + 1) if string[j:] < string[i:])
        for i in range(len(string))
    ]
    lengths, groups = compute_lyndon_groups(np.array(string, np.int64))
    lyndon_words = [string[start:end] for start, end in enumerate(ends)]
    assert lengths.tolist() == [len(word) for word in lyndon_words]
    assert groups.tolist() == [
        sum(other < word for other in lyndon_words) for word in lyndon_words
    ]


@settings(max_examples=300, deadline=None)
@given(STRINGS, st.integers(0, 8), st.integers(2, 5))
def test_maximal_runs_match_brute_force(string, min_length, min_repeats):
    actual = find_maximal_runs(np.array(string, np.int64), min_length, min_repeats)
    assert list(map(tuple, actual.tolist())) == find_periodic_runs_brute_force(
        string, min_length, min_repeats
    )


def test_finds_runs_per_row_without_crossing_document_boundaries(spark, small_batches):
    rng = Random(31)
    texts = [
        *(generate_repetitive_text(rng) for _ in range(150)),
        *["ha ha ha"] * 4,
        "Ha ha ha ha ha ha",
        "漢 字 " * 9,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = []
    for doc_id, text in rows:
        tokens = split_on_whitespace(text)
        runs = find_periodic_runs_brute_force(tokens, 6, 4)
        expected.append((doc_id, len(tokens), runs, collapsed(tokens, runs)))
    assert to_multiset(find_runs(documents(spark, rows))) == to_multiset(expected)
    expected_summaries = [
        (doc_id, *summarize_runs(split_on_whitespace(text))) for doc_id, text in rows
    ]
    assert to_multiset(run_summaries(documents(spark, rows))) == to_multiset(
        expected_summaries
    )


def test_reports_first_run_when_lengths_tie(spark):
    (row,) = run_summaries(
        documents(spark, [(1, "x " + "a b " * 4 + "c " * 8)])
    ).collect()
    assert row[1:6] == (2, 1, 8, 2, 4000)


def test_handles_long_texts_and_periods_without_shuffle(spark):
    phrase = [f"w{i}" for i in range(30_000)]
    rows = [
        (1, "intro " + " ".join(phrase * 4 + phrase[:7])),
        (2, "na " * 300_000 + "end"),
    ]
    result_df = find_runs(documents(spark, rows))
    long_period_row = (1, 120_008, [(1, 120_007, 30_000)], " ".join(["intro", *phrase]))
    assert to_multiset(result_df) == to_multiset(
        [long_period_row, (2, 300_001, [(0, 300_000, 1)], "na end")]
    )
    assert "Exchange" not in get_final_plan(result_df)


def test_collapse_runs_preserves_rows_schema_and_clean_texts(spark):
    docs_df = documents(
        spark,
        [(1, "go\ton go on go on stop"), (2, "two  spaces\nstay"), *EDGE_CASE_ROWS],
    )
    expected = [(1, "go on stop"), (2, "two  spaces\nstay"), *EDGE_CASE_ROWS]
    cleaned_df = collapse_runs(docs_df, RepetitionConfig(min_repeats=3))
    assert cleaned_df.dtypes == docs_df.dtypes
    assert to_multiset(cleaned_df) == to_multiset(
        (*row, *["extra"] * len(COLLIDING_COLUMN_NAMES)) for row in expected
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert not run_summaries(documents(spark, [])).collect()
    with pytest.raises(ValueError, match="at least twice"):
        RepetitionConfig(min_repeats=1)
