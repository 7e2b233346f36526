"""Detect benchmark contamination in a corpus using word-level Wu-Manber search."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
)

from closecast.llm.batches import (
    batch_udf,
    build_byte_class_table,
    limit_arrow_batch_size,
    lengths_to_offsets,
    split_words,
    spread,
)
from closecast.llm.rows import join_on_doc_key, text_digest
from closecast.llm.shared_tables import CANDIDATES_SCHEMA, WindowFilterTables
from closecast.llm.wu_manber import WuManber
from closecast.runtime import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Benchmarks with up to this many words are indexed in memory in every task, at about 60 bytes per word.
MAX_INDEXED_WORDS = 1_000_000

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTE_CLASSES = build_byte_class_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)

_WINDOWS_PER_EXCERPT = 1024

_MATCHES_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    max_indexed_words: int = MAX_INDEXED_WORDS,
) -> DataFrame:
    """Find the words in each document that are covered by a window of a benchmark item (``item_id``, ``text``).

    Matching ignores case for ASCII letters only. A window is ``window_words`` consecutive words of an item, or the
    whole item if it is shorter. Returns ``doc_id``, the text ``digest``, ``n_words``, the sorted matched positions
    ``hit_words``, their count ``n_hit``, the sorted matching ``item_ids`` as strings, and a ``contaminated`` flag, set
    when there are matches and they cover at least ``contaminated_percent`` percent of the words.

    The corpus is scanned once. A benchmark larger than ``max_indexed_words`` is never collected to the driver:
    fixed-size filter tables are broadcast instead, and a join verifies the candidates. Each row of ``docs`` yields one
    output row, including duplicates and rows with a null id; empty input returns no rows. Null and empty texts have no
    words and match nothing, and an empty benchmark produces no matches. Items that share an id count as one item;
    items with a null id still match words but are omitted from ``item_ids``.
    """
    excerpts = materialize(_split_into_excerpts(benchmark, window_words))
    texts = limit_arrow_batch_size(docs).select(
        "doc_id", text_digest().alias("digest"), "text"
    )
    if (excerpts.agg(F.sum(size("words"))).first()[0] or 0) <= max_indexed_words:
        search_udf = batch_udf(_MATCHES_SCHEMA)(
            BenchmarkIndex(excerpts.toArrow(), window_words).search
        )
        matches = texts.select("doc_id", "digest", inline(array(search_udf("text"))))
    else:
        matches = _search_by_join(texts, excerpts, window_words)
    n_hit = size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= contaminated_percent * col("n_words"))
    return matches.withColumns(
        {
            "item_ids": sort_array("item_ids"),
            "n_hit": n_hit,
            "contaminated": contaminated,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, **options).filter("contaminated")
    return join_on_doc_key(
        docs,
        materialize(contaminated.select("doc_id", "digest").distinct()),
        "left_anti",
    )


def _split_into_excerpts(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Tokenize the benchmark items, splitting long ones into overlapping excerpts that together cover every window."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)
    items = benchmark.select(
        col("item_id").cast("string"), words.alias("words")
    ).filter(size("words") > 0)
    starts = sequence(
        lit(1),
        greatest(size("words") - window_words + 1, lit(1)),
        lit(_WINDOWS_PER_EXCERPT),
    )
    excerpts = transform(
        starts,
        lambda start: F.slice("words", start, _WINDOWS_PER_EXCERPT + window_words - 1),
    )
    return items.select("item_id", explode(excerpts).alias("words")).distinct()


def _search_by_join(
    texts: DataFrame, excerpts: DataFrame, window_words: int
) -> DataFrame:
    """Find candidates with fixed-size filter tables, then verify them with a Spark join to the benchmark windows."""
    windows = materialize(_explode_windows(excerpts, window_words))
    tables = texts.sparkSession.sparkContext.broadcast(
        WindowFilterTables.of(excerpts, window_words)
    )
    candidates_udf = batch_udf(CANDIDATES_SCHEMA)(
        lambda batch: tables.value.stops(
            split_words(pc.ascii_lower(batch), _WORD_BYTE_CLASSES)
        )
    )
    scanned = materialize(
        texts.select("doc_id", "digest", inline(array(candidates_udf("text"))))
    )

    # Materialize both sides of each join so that Spark can split skewed keys: windows shared by many texts or items.
    candidates = materialize(scanned.select("digest", inline("stops")).distinct())
    verified = materialize(
        candidates.join(materialize(windows.select("window").distinct()), "window")
    )
    positions = verified.select(
        "digest", explode(sequence("first", "last")).alias("word")
    )
    hits = positions.groupBy("digest").agg(
        sort_array(collect_set("word")).alias("hit_words")
    )
    items = materialize(verified.select("digest", "window").distinct()).join(
        windows, "window"
    )
    matches = materialize(
        hits.join(
            items.groupBy("digest").agg(collect_set("item_id").alias("item_ids")),
            "digest",
        )
    )
    array_cols = (
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return scanned.join(matches, "digest", "left").select(
        "doc_id", "digest", "n_words", *array_cols
    )


def _explode_windows(excerpts: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs, with each window as space-separated words."""
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts,
        lambda start: array_join(F.slice("words", start, window_words), " ").cast(
            "binary"
        ),
    )
    return excerpts.select("item_id", explode(windows).alias("window")).distinct()


class BenchmarkIndex:
    """An index of excerpt windows as patterns of dictionary-encoded words. Out-of-vocabulary words map to 0.

    Each window length gets its own matcher, because a matcher's shortest pattern limits its maximum shift.
    """

    def __init__(self, excerpts: pa.Table, window_words: int):
        encoded = (
            pc.list_flatten(excerpts["words"])
            .cast(pa.large_binary())
            .combine_chunks()
            .dictionary_encode()
        )
        self.vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy().astype(np.uint32) + 1
        items = excerpts["item_id"].combine_chunks().dictionary_encode()
        self.item_ids = items.dictionary

        sizes = pc.list_value_length(excerpts["words"]).to_numpy()
        lengths = np.minimum(sizes, window_words)
        n_windows = sizes - lengths + 1
        ends = spread(lengths_to_offsets(sizes)[:-1] + lengths, n_windows)
        lengths = np.repeat(lengths, n_windows)
        item_codes = np.repeat(items.indices.fill_null(-1).to_numpy(), n_windows)

        # Deduplicate identical windows into one pattern, identified by the end offset of its first occurrence.
        self.matchers = []
        pattern_ids = np.empty_like(ends)
        for length in np.unique(lengths).tolist():
            window_ends = ends[lengths == length]
            group_ids = np.zeros(len(window_ends), np.int64)
            for lookback in range(1, length + 1):
                _, first_indices, group_ids = np.unique(
                    group_ids << 32 | symbols[window_ends - lookback], True, True
                )
            pattern_ids[lengths == length] = window_ends[first_indices][group_ids]
            self.matchers.append(WuManber(symbols, window_ends[first_indices], length))
        self.owners = _collect_sets_by_row(
            pattern_ids[item_codes >= 0], item_codes[item_codes >= 0], len(symbols) + 1
        )

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched word positions and matching item ids for each text."""
        words, offsets = split_words(pc.ascii_lower(texts), _WORD_BYTE_CLASSES)
        symbols = (
            pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1
        ).astype(np.uint32)
        is_hit = np.zeros(len(symbols), bool)
        rows = [offsets[:0]]
        pattern_ids = [offsets[:0]]
        for matcher in self.matchers:
            ends, matched_ids = matcher.find(symbols)
            row = np.searchsorted(offsets, ends) - 1
            within_text = ends - matcher.length >= offsets[row]
            for lookback in range(1, matcher.length + 1):
                is_hit[ends[within_text] - lookback] = True
            rows.append(row[within_text])
            pattern_ids.append(matched_ids[within_text])

        hits = np.flatnonzero(is_hit)
        hit_rows = np.searchsorted(offsets, hits, "right") - 1
        pattern_ids = _collect_sets_by_row(
            np.concatenate(rows), np.concatenate(pattern_ids), len(texts)
        )
        item_ids = [[]] * len(texts)
        for row in np.unique(hit_rows).tolist():
            item_ids[row] = self.item_ids.take(
                self.owners.take(pattern_ids[row].values).flatten().unique()
            ).to_pylist()
        columns = {
            "n_words": pa.array(np.diff(offsets)),
            "hit_words": _collect_sets_by_row(
                hit_rows, hits - offsets[hit_rows], len(texts)
            ),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())


def _collect_sets_by_row(
    rows: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Return the sorted distinct values for each row index in ``range(n_rows)``."""
    pairs = np.unique(rows.astype(np.int64) << 32 | values)
    return pa.ListArray.from_arrays(
        np.searchsorted(pairs >> 32, np.arange(n_rows + 1)), pairs.astype(np.int32)
    )
