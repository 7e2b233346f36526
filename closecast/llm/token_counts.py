"""Token counting with a unigram vocabulary, using a trie to share Viterbi computation across common prefixes."""

from __future__ import annotations

import math
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, coalesce, lit, regexp_extract_all, size
from sentencepiece import SentencePieceProcessor

from closecast.llm.batches import matrix_to_lists
from closecast.llm.word_table import BLOCK_WORDS, Solver, join_word_values

# SentencePiece's word-start marker, and its penalty for unknown characters relative to the lowest piece score.
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Subword pieces and their log probabilities.

    An unknown character counts as one token, or as one token per byte with ``byte_fallback``.
    """

    scores: dict[str, float]
    byte_fallback: bool = False

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramVocabulary:
        """Load the vocabulary from a SentencePiece model file.

        Unigram models store log probabilities. BPE models store negated ranks, which are converted to probabilities
        using Zipf's law, so the resulting token counts only approximate those produced by BPE merges.
        """
        model = SentencePieceProcessor(model_file=str(path))
        piece_ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in reserved_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            harmonic_sum = sum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(ranked, 1)
            }
        return cls(scores, any(map(model.is_byte, piece_ids)))


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``n_tokens`` for the full text of each document.

    Text is split on whitespace into pre-tokens, each prefixed with the word-start marker. A pre-token's count is the
    length of its most probable segmentation, with ties broken by fewest tokens. Each input row produces one output
    row, including duplicates and rows with a null ID. Null, empty and blank texts have counts of 0. Empty input
    produces no rows, and other columns are ignored regardless of their names.
    """
    words = regexp_extract_all(coalesce("text", lit("")), lit(r"(?U)\S+"), 0)
    token_counts = join_word_values(
        docs, words, lambda: _make_token_counter(vocabulary), block_words
    )
    n_tokens = aggregate(
        "values", lit(0).cast("long"), lambda total, count: total + count
    )
    return token_counts.select(
        "doc_id",
        size("values").cast("long").alias("n_words"),
        n_tokens.alias("n_tokens"),
    )


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix, stored in depth-first order.

    A node's parent is the nearest preceding node with a smaller depth.
    """

    depths: list[int]
    characters: str
    terminals: dict[str, int]

    @classmethod
    def of(cls, words: list[str]) -> PrefixTrie:
        """Build a trie from distinct, non-empty words.

        Words are inserted in sorted order, so each adds only the suffix after its common prefix with the previous word.
        """
        depths = []
        suffixes = []
        terminals = {}
        previous = ""
        for word in sorted(words):
            prefix_length = 0
            for char, previous_char in zip(word, previous):
                if char != previous_char:
                    break
                prefix_length += 1
            depths += range(prefix_length + 1, len(word) + 1)
            suffixes.append(word[prefix_length:])
            terminals[word], previous = len(depths) - 1, word
        return cls(depths, "".join(suffixes), terminals)


class ForwardScorer:
    """Viterbi forward pass that scores the best segmentation of every prefix in a trie, visiting each node once."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self.byte_fallback = vocabulary.byte_fallback
        self.unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        )
        # Prefixes that are not pieces themselves score -inf: they can be extended but cannot end a segmentation.
        prefixes = (
            piece[:end] for piece in vocabulary.scores for end in range(1, len(piece))
        )
        self.scores = dict.fromkeys(prefixes, -math.inf) | vocabulary.scores

    def terminal_counts(self, trie: PrefixTrie) -> dict[str, int]:
        """Return the token count of each word in the trie."""
        # Each node on the path from the root holds its partial matches, with the score and token count before each.
        path = [[("", 0.0, 0)]]
        counts = []
        get_score = self.scores.get
        for depth, character in zip(trie.depths, trie.characters):
            del path[depth:]
            best_score = -math.inf
            best_count = 0
            partial_matches = []
            for prefix, prev_score, prev_count in path[-1]:
                piece = prefix + character
                score = get_score(piece)
                if score is not None:
                    partial_matches.append((piece, prev_score, prev_count))
                    if (
                        prev_score + score > best_score
                        or prev_score + score == best_score
                        and prev_count < best_count
                    ):
                        best_score = prev_score + score
                        best_count = prev_count + 1
            # The last candidate was the single character, following the parent's best segmentation.
            if (
                score is None or score == -math.inf
            ) and prev_score + self.unknown_score > best_score:
                best_score = prev_score + self.unknown_score
                best_count = prev_count + (
                    len(character.encode()) if self.byte_fallback else 1
                )
            partial_matches.append(("", best_score, best_count))
            path.append(partial_matches)
            counts.append(best_count)
        return {word: counts[node] for word, node in trie.terminals.items()}


def _make_token_counter(vocabulary: UnigramVocabulary) -> Solver:
    scorer = ForwardScorer(vocabulary)

    def count_word_tokens(words: list[str]) -> pa.ListArray:
        pre_tokens = [WORD_START + word for word in words]
        counts = scorer.terminal_counts(PrefixTrie.of(pre_tokens))
        return matrix_to_lists(
            np.array([counts[pre_token] for pre_token in pre_tokens], np.int32)[:, None]
        )

    return count_word_tokens
