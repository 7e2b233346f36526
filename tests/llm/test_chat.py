"""All messages in these tests are synthetic."""

from collections import Counter
from random import Random

import pytest

from closecast.llm.chat import MAX_THREAD_BYTES, format_conversations, link_replies
from closecast.llm.quotations import parse_blocks, passages
from tests.llm.corpus import to_multiset, documents, get_final_plan, generate_text

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"

THREAD_ROWS = [
    (1, 0, "user", "Which oven is best? I bake a lot of bread."),
    (
        1,
        10,
        "assistant",
        "On Monday, Kim wrote:\n\n> WHICH oven\n> is  best?\n\nOne with steam.",
    ),
    (1, 20, "assistant", "> I bake a lot of bread.\nThen buy a stone."),
    (
        1,
        30,
        "user",
        ">> Which oven is best? I bake a lot of bread.\n> One with steam.\nWhy steam?",
    ),
    (1, 40, "user", "> > Then buy a stone.\n> This message was deleted.\nHow thick?"),
    (1, 50, "assistant", "Two centimetres."),
    (2, 0, "user", "> One with steam.\nQuoted from another thread."),
]


def test_parses_quote_levels_attributions_code_and_forwarded_text():
    text = "Lee wrote:\r\n> a\n> Sam writes:\n>> b\nmine\n```\n>>> 1 + 1\n```\n--- Original Message ---\nc\n> d"
    quoted, authored, forwarded = parse_blocks(text)
    quoted_lines = [
        (line.level, line.text.strip()) for line in quoted + forwarded if line.text
    ]
    assert quoted_lines == [(1, "a"), (2, "b"), (1, "c"), (2, "d")]
    assert "".join(line.raw for line in authored) == "mine\n```\n>>> 1 + 1\n```\n"
    assert "".join(line.raw for line in quoted + authored + forwarded) == text


def test_fingerprint_ignores_wrapping_case_and_ligatures():
    (original,) = passages(parse_blocks("The ﬁrst sentence."))
    assert original._replace(level=1) in passages(
        parse_blocks("> the FIRST\n>   sentence.")
    )


@pytest.mark.parametrize("thread_bytes", [0, MAX_THREAD_BYTES])
def test_strips_only_quote_blocks_with_matched_source(spark, thread_bytes):
    console = "Try this:\n>>> 1 + 1\n2\n>= 5 is needed"
    citation = "The manual said:\n\n> Never do that.\nSo do not."
    rows = [
        (1, 0, "user", "How do I add?"),
        (1, 1, "assistant", f"Kim wrote:\n> How do I add?\n\n{console}"),
    ]
    rows.append((1, 2, "user", f"> Try this:\n\n{citation}"))
    linked_df = link_replies(documents(spark, rows, MESSAGES_SCHEMA), thread_bytes)
    assert to_multiset(linked_df.select("turn", "content")) == to_multiset(
        enumerate(["How do I add?", console, citation])
    )


def test_links_and_contents_match_brute_force(spark):
    rng, rows, expected = Random(25), [], []
    for conv_id in range(20):
        messages = [
            [(rng.randrange(3), "la" * rng.randint(1, 12)) for _ in range(3)]
            for _ in range(12)
        ]
        for turn, lines in enumerate(messages):
            quoted_lengths, content_lines, raw_lines = (
                Counter(),
                [],
                [f"{'>' * level} {text}.\n" for level, text in lines],
            )
            for (level, text), line in zip(lines, raw_lines):
                sources = [
                    earlier_turn
                    for earlier_turn in range(turn)
                    if level and (0, text) in messages[earlier_turn]
                ]
                quoted_lengths.update(
                    {(level, sources[-1]): len(text)} if sources else {}
                )
                content_lines.append("" if sources else line)
            ranked = sorted(
                (level, -length, -source)
                for (level, source), length in quoted_lengths.items()
            )
            parent = -ranked[0][2] if ranked else turn - 1 if turn else None
            rows.append((conv_id, turn, "user", "\n".join(raw_lines)))
            expected.append(
                (conv_id, turn, parent, "\n".join(content_lines).strip("\n"))
            )
    linked_df = link_replies(documents(spark, rows, MESSAGES_SCHEMA))
    assert to_multiset(
        linked_df.select("conv_id", "turn", "reply_to", "content")
    ) == to_multiset(expected)


def test_replies_link_to_quoted_messages_and_form_branches(spark):
    linked_df = link_replies(documents(spark, THREAD_ROWS, MESSAGES_SCHEMA))
    assert to_multiset(
        linked_df.select("conv_id", "turn", "reply_to", "quote_level", "position")
    ) == to_multiset(
        [
            (1, 0, None, None, 0),
            (1, 10, 0, 1, 1),
            (1, 30, 10, 1, 2),
            (1, 20, 0, 1, 0),
            (1, 40, 20, 2, 1),
            (1, 50, 40, None, 2),
            (2, 0, None, None, 0),
        ]
    )
    conversations_df = format_conversations(linked_df, "%s: %s|").filter("conv_id = 1")
    assert to_multiset(
        conversations_df.select("answers", "turns", "n_quoting", "text")
    ) == to_multiset(
        [
            (
                None,
                [0, 10, 30],
                2,
                f"user: {THREAD_ROWS[0][3]}|assistant: One with steam.|user: Why steam?|",
            ),
            (
                0,
                [20, 40, 50],
                2,
                "assistant: Then buy a stone.|user: How thick?|assistant: Two centimetres.|",
            ),
        ]
    )


@pytest.mark.parametrize("thread_bytes", [0, MAX_THREAD_BYTES])
def test_reconstructs_long_thread_with_passage_shared_by_all_messages(
    spark, thread_bytes
):
    rng = Random(24)
    contents = [
        f"Note {turn} {generate_text(rng, 40_000 if turn == 5 else 8)}.\nKind regards."
        for turn in range(400)
    ]
    parents = [None] + [
        turn - 1 if turn < 150 else rng.randrange(turn) for turn in range(1, 400)
    ]
    quotes = [
        "" if parent is None else "> " + contents[parent].replace("\n", "\n> ") + "\n"
        for parent in parents
    ]
    rows = [(7, turn, "user", quotes[turn] + contents[turn]) for turn in range(400)]
    positions = [0]
    for turn in range(1, 400):
        positions.append(
            positions[parents[turn]] + 1 if parents.index(parents[turn]) == turn else 0
        )

    linked_df = link_replies(
        documents(spark, rng.sample(rows, len(rows)), MESSAGES_SCHEMA), thread_bytes
    )
    expected = zip(range(400), parents, positions, contents)
    assert to_multiset(
        linked_df.select("turn", "reply_to", "position", "content")
    ) == to_multiset(expected)
    chunks = format_conversations(linked_df).collect()
    assert max(chunk.n_messages for chunk in chunks) == 64
    assert all(
        [parents[turn] for turn in chunk.turns] == [chunk.answers, *chunk.turns[:-1]]
        for chunk in chunks
    )
    assert sum(chunk.text.count("<|im_start|>user\n") for chunk in chunks) == 400


def test_distributing_large_threads_does_not_change_results(spark):
    rng = Random(26)

    def generate_message() -> str:
        return "\n".join(
            f"{'>' * rng.randrange(3)} {'la' * rng.randint(1, 9)}." for _ in range(4)
        )

    thread_sizes = {None: 30, 1: 30, 2: 3, 3: 1}
    rows = [
        (conv_id, rng.randrange(size), "user", generate_message())
        for conv_id, size in thread_sizes.items()
        for _ in range(size)
    ]
    messages_df = documents(spark, rows + rows[::7], MESSAGES_SCHEMA)
    grouped_df = link_replies(messages_df)
    hybrid_df = link_replies(messages_df, thread_bytes=3000)
    assert grouped_df.dtypes == hybrid_df.dtypes
    assert to_multiset(grouped_df) == to_multiset(hybrid_df)
    assert grouped_df.count() == len(set(rows))


def test_links_short_threads_with_single_shuffle(spark):
    plan = get_final_plan(link_replies(documents(spark, THREAD_ROWS, MESSAGES_SCHEMA)))
    assert plan.count("Exchange") == plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("thread_bytes", [0, MAX_THREAD_BYTES])
def test_handles_nulls_duplicate_rows_and_tied_turns(spark, thread_bytes):
    rows = [
        (None, None, None, None),
        *[(None, 1, "user", "")] * 2,
        (3, 1, "user", "a"),
        (3, 1, "user", "b"),
    ]
    linked_df = link_replies(documents(spark, rows, MESSAGES_SCHEMA), thread_bytes)
    expected = [
        (None, None, "unknown", 0),
        (None, 1, "user", 1),
        (3, 1, "user", 0),
        (3, 1, "user", 1),
    ]
    assert to_multiset(
        linked_df.select("conv_id", "turn", "role", "position")
    ) == to_multiset(expected)
    assert to_multiset(
        format_conversations(linked_df).select("conv_id", "n_messages")
    ) == to_multiset([(None, 2), (3, 2)])


def test_empty_input_returns_no_rows(spark):
    assert not format_conversations(
        link_replies(documents(spark, [], MESSAGES_SCHEMA))
    ).collect()
