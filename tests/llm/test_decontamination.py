import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from closecast.llm.batches import TokenizedTexts
from closecast.llm.decontamination import drop_contaminated, find_contamination
from closecast.llm.shared_tables import WindowFilterTables
from closecast.llm.wu_manber import WuManber
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    words,
)
from tests.support import get_physical_plan

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contamination_brute_force(rows, items):
    """Find contamination by checking every document position against all benchmark n-grams."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - 12, 1) if tokens else 0):
            item_ids_by_ngram.setdefault(tuple(tokens[start : start + 13]), set()).add(
                item_id
            )
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(tokens[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(tokens), sorted(matched_positions), sorted(
            map(str, matched_item_ids)
        ), len(matched_positions), bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(
            tokens
        )


@pytest.fixture(scope="module")
def corpus():
    """Generate benchmark items of varying length and documents that quote excerpts with altered case and punctuation."""
    rng = Random(5)
    items = [*enumerate(generate_text(rng, size) for size in [*range(1, 30), 2500])]
    items += [
        items[20],
        (100, items[21][1]),
        (None, "No Id"),
        (101, None),
        (102, "..."),
        (103, "É la " * 10),
    ]
    texts = []
    for _ in range(300):
        item_words = rng.choice([text for _, text in items if text]).split()
        start = rng.choice([0, rng.randrange(len(item_words))])
        quote = rng.choice([" ", ", ", "_\n"]).join(
            item_words[start : start + rng.choice([12, 13, 14, 40])]
        )
        texts.append(
            f"{generate_text(rng, rng.choice([0, 3, 400]))} {rng.choice([quote, quote.upper()])}"
        )
    boundary_words = items[12][1].split()
    texts += [
        " ".join(boundary_words[:6]),
        " ".join(boundary_words[6:]),
        f"{generate_text(rng, 50_000)} {items[29][1]}",
        "é la " * 10,
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS, (0, texts[0])], items


@pytest.mark.parametrize("max_indexed_words", [1_000_000, 1000])
def test_matches_brute_force_in_single_scan_regardless_of_benchmark_size(
    spark, corpus, written, max_indexed_words
):
    rows, items = corpus
    input_dfs = documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(*input_dfs, max_indexed_words=max_indexed_words)
    assert (
        sum(
            plan.count("ArrowEvalPython")
            for plan in [*written, get_physical_plan(result_df)]
        )
        == 1
    )
    assert to_multiset(result_df.drop("digest")) == to_multiset(
        find_contamination_brute_force(rows, items)
    )


def test_window_filter_has_few_false_positives(spark):
    rng = Random(8)
    items = [words(rng, 40) for _ in range(2000)]
    filter_tables = WindowFilterTables.of(
        spark.createDataFrame(zip(items), "words array<string>"), 13
    )
    tokens = [*words(rng, 50_000), *items[7][:13]]
    (result,) = filter_tables.stops(
        TokenizedTexts(
            pa.array(tokens).cast(pa.large_binary()), np.array([0, len(tokens)])
        )
    ).to_pylist()
    assert len(result["stops"]) < 5 and result["stops"][-1]["first"] == 50_000


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_drops_documents_with_at_least_five_percent_overlap(
    spark, monkeypatch, as_if_large, max_broadcast
):
    monkeypatch.setattr("closecast.llm.rows.MAX_BROADCAST_ROWS", max_broadcast)
    item = " ".join(f"w{i}" for i in range(13))
    filler = words(Random(6), 248)
    rows = [
        (1, " ".join([item, *filler[:247]])),
        (1, " ".join([item, *filler])),
        (None, item),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, documents(spark, [(1, item)], ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [rows[1], *EDGE_CASE_ROWS]
    )


def test_shift_table_skips_most_non_matching_positions():
    rng = np.random.default_rng(7)
    patterns, text = (
        rng.integers(1, 500, size, dtype=np.uint32) for size in (1300, 100_000)
    )
    text[5000:5013] = patterns[13:26]
    matcher = WuManber(patterns, np.arange(13, 1301, 13), 13)
    assert matcher.shifts.mean() > 8
    assert len(matcher.stops(text)) < 1000
    assert [ends.tolist() for ends in matcher.find(text)] == [[5013], [26]]


def test_handles_empty_inputs(spark, corpus):
    assert not find_contamination(
        documents(spark, []), documents(spark, corpus[1], ITEMS_SCHEMA)
    ).collect()
    result_df = find_contamination(
        documents(spark, EDGE_CASE_ROWS), documents(spark, [], ITEMS_SCHEMA)
    )
    assert to_multiset(result_df.drop("digest")) == to_multiset(
        find_contamination_brute_force(EDGE_CASE_ROWS, [])
    )
