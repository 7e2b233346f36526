"""Detect consecutively repeated phrases, such as those produced by looping generators and broken templates.

A *run* is a maximal sequence of words in which words one period apart are equal. All periods are considered, from a
single word to a large fraction of the text. Runs never cross document boundaries, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, when

from closecast.llm.batches import (
    batch_udf,
    build_byte_class_table,
    limit_arrow_batch_size,
    lengths_to_offsets,
    split_words,
)
from closecast.llm.lyndon import find_maximal_runs

_WORD_BYTE_CLASSES = build_byte_class_table(lambda byte: not byte.isspace())


@dataclass(frozen=True)
class RepetitionConfig:
    """Detection thresholds: a run must span at least ``min_words`` words and ``min_repeats`` of its smallest period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run holds its period at least twice")


def find_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for every row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a ``start``, ``length`` and
    ``period``; runs are sorted by start and then period, and may overlap or nest. ``collapsed`` drops the words after
    the first period of each run and joins the rest with single spaces.

    A null, empty or blank text has no words, no runs and an empty ``collapsed``. There is one output row per input row,
    including duplicates and rows with a null id, so empty input gives empty output. Other columns are ignored. Texts
    are never truncated and need about 250 bytes of memory per word.
    """
    return (
        limit_arrow_batch_size(docs)
        .select("doc_id", _analyse_runs(config).alias("found"))
        .select("doc_id", "found.*")
    )


def collapse_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Collapse each run in ``text`` to its first period, keeping all rows and columns.

    Null texts and texts without runs are unchanged.
    """
    analysis = _analyse_runs(config)
    text = when(size(analysis["runs"]) > 0, analysis["collapsed"]).otherwise(
        col("text")
    )
    return limit_arrow_batch_size(docs).withColumn("text", text)


def _analyse_runs(config: RepetitionConfig) -> Column:
    @batch_udf(
        "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    def analyse(texts: pa.Array) -> pa.Array:
        words = split_words(texts, _WORD_BYTE_CLASSES)
        n_words = np.diff(words.offsets)
        total_words = len(words.values)
        # Give each text a disjoint symbol range, so the batch is searched as one sequence without runs crossing texts.
        text_starts = np.repeat(words.offsets[:-1], n_words)
        symbols = (
            text_starts * total_words
            + words.values.dictionary_encode().indices.to_numpy()
        )
        starts, lengths, periods = find_maximal_runs(
            symbols, config.min_words, config.min_repeats
        ).T
        fields = [starts - text_starts[starts], lengths, periods]
        runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])

        start_counts, end_counts = (
            np.bincount(starts + offset, minlength=total_words + 1)
            for offset in (periods, lengths)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        kept_words = pa.LargeListArray.from_arrays(
            lengths_to_offsets(keep_mask)[words.offsets], words.values.filter(keep_mask)
        )
        collapsed = (
            pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary()))
            .cast(pa.binary())
            .view(pa.string())
        )
        columns = [
            n_words,
            pa.ListArray.from_arrays(np.searchsorted(starts, words.offsets), runs),
            collapsed,
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    return analyse("text")
