import math
from functools import cache
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from closecast.llm.queries import (
    PIECES_FILE,
    read_table,
    resolve_tokenizer_path,
    unigram_token_counts,
)
from closecast.llm.token_counts import (
    UNKNOWN_PENALTY,
    WORD_START,
    ForwardScorer,
    PrefixTrie,
    UnigramVocabulary,
    count_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    words,
)
from tests.support import TINY


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(resolve_tokenizer_path(PIECES_FILE))


def make_brute_force_counter(vocabulary: UnigramVocabulary):
    """Return a reference token counter that recursively tries every first piece of a word, without prefix sharing."""
    unknown_score = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY

    @cache
    def find_min_cost(word: str) -> tuple[float, int]:
        if not word:
            return 0.0, 0
        piece_ends = [
            end for end in range(1, len(word) + 1) if word[:end] in vocabulary.scores
        ]
        candidates = [(end, vocabulary.scores[word[:end]], 1) for end in piece_ends]
        if word[0] not in vocabulary.scores:
            candidates.append(
                (
                    1,
                    unknown_score,
                    len(word[0].encode()) if vocabulary.byte_fallback else 1,
                )
            )
        return min(
            (find_min_cost(word[end:])[0] - score, find_min_cost(word[end:])[1] + count)
            for end, score, count in candidates
        )

    return lambda word: find_min_cost(word)[1]


def test_trie_stores_shared_prefix_once():
    trie = PrefixTrie.of(["team", "tea", "ten", "a"])
    assert trie == PrefixTrie(
        [1, 1, 2, 3, 4, 3], "ateamn", {"a": 0, "tea": 3, "team": 4, "ten": 5}
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-5, -1).map(float)
    ),
    st.sets(st.text("abé漢", min_size=1, max_size=9)),
    st.booleans(),
)
def test_counts_match_brute_force_including_tied_scores(
    scores, sample_words, byte_fallback
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    count_word_tokens = make_brute_force_counter(vocabulary)
    assert ForwardScorer(vocabulary).terminal_counts(
        PrefixTrie.of(list(sample_words))
    ) == {w: count_word_tokens(w) for w in sample_words}


def test_counts_match_unigram_tokenizer(vocabulary):
    assert sum(map(math.exp, vocabulary.scores.values())) == pytest.approx(1)
    model = Unigram(list(vocabulary.scores.items()))
    pre_tokens = {WORD_START + word for word in words(Random(3), 3000)}
    counts = ForwardScorer(vocabulary).terminal_counts(PrefixTrie.of(list(pre_tokens)))
    assert counts == {
        pre_token: len(model.tokenize(pre_token)) for pre_token in pre_tokens
    }


def test_document_token_count_sums_per_word_counts(spark, vocabulary, small_batches):
    rng = Random(4)
    count_word_tokens = make_brute_force_counter(vocabulary)
    rows = [
        *enumerate(generate_text(rng, size) for size in [*range(200), 80_000]),
        *EDGE_CASE_ROWS,
    ]
    split_docs = [(doc_id, (text or "").split()) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(doc_words),
            sum(count_word_tokens(WORD_START + word) for word in doc_words),
        )
        for doc_id, doc_words in split_docs
    ]
    assert to_multiset(
        count_tokens(documents(spark, rows), vocabulary, block_words=3000)
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert not count_tokens(documents(spark, []), vocabulary).collect()


def test_sample_document_counts_match_brute_force(spark, vocabulary):
    count_word_tokens = make_brute_force_counter(vocabulary)
    split_docs = [
        (row.doc_id, row.text.split())
        for row in read_table(spark, TINY, "documents").collect()
    ]
    expected = [
        (
            doc_id,
            len(doc_words),
            sum(count_word_tokens(WORD_START + word) for word in doc_words),
        )
        for doc_id, doc_words in split_docs
    ]
    assert to_multiset(unigram_token_counts(spark, TINY)) == to_multiset(expected)
