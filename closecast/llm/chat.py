"""Convert threads of messages that quote each other into chat conversations with the quotes removed.

Quotes only link within a thread (``conv_id``), so one shuffle by thread co-locates them with their sources for a local
hash join. The data can be heavily skewed, though: one thread may contain a third of all messages, and one passage may
appear in all of them. Thread sizes are therefore estimated first, and a large thread is never collected into one task:
its sources are found by a range-partitioned as-of join, and its reply chains by pointer doubling.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    format_string,
    get,
    inline,
    last,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from closecast.functions.sql import to_aliased_columns
from closecast.llm.batches import as_list, batch_udf, limit_arrow_batch_size
from closecast.llm.quotations import Passage, parse_blocks, passages
from closecast.llm.rows import broadcast_if_small
from closecast.runtime import materialize, get_task_count

# ChatML template for one message: role, then content.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
MESSAGES_PER_PART = 64
UNKNOWN_ROLE = "unknown"
MAX_THREAD_BYTES = 1 << 20

# Estimated size per passage. Even an empty message has two, so the thread size limit also bounds the message count.
_PASSAGE_BYTES = 40

# Every message contains a sentinel passage and also quotes it at this level, as a fallback link to the previous message.
_UNQUOTED = 2**31 - 1


class _ReplyLink(NamedTuple):
    """A message's place in its reply chain and its matched quote blocks. Messages are indexed in send order."""

    parent: int | None
    level: int | None
    head: int
    position: int
    quotes: list[int]


def link_replies(
    messages: DataFrame, thread_bytes: int = MAX_THREAD_BYTES
) -> DataFrame:
    """Assign each message (``conv_id``, ``turn``, ``role``, ``text``) to a reply chain and strip its quotes.

    The source of a quoted passage is the latest earlier message in the thread that contains it unquoted. A message's
    parent is the source of its shallowest matched quotes, with ties broken by most quoted characters, then recency.
    A nested quote can therefore bridge a missing message. With no match, the parent is the previous message. The first
    reply to a message continues its chain, and each later reply starts a new ``branch``. A quoted block is stripped
    only if one of its passages has a source. Other blocks, such as citations or console prompts, are preserved.

    Returns ``conv_id``, ``branch``, the zero-based ``position`` in the branch, ``turn``, ``role``, the parent's turn as
    ``reply_to``, the ``quote_level`` of the linking quote (null if none), and ``content``. Rows are deduplicated.
    Distinct messages with the same turn are all kept, ordered by hash. Null ``conv_id`` values form one thread, null
    turns sort first, a null role becomes ``unknown`` and a null text becomes empty. Empty input returns no rows.

    Threads estimated above ``thread_bytes`` are distributed across all tasks. This affects the plan, never the result.
    """
    parsed = materialize(_parse_messages(messages))
    thread_sizes = parsed.groupBy(col("key.conv_id").alias("thread")).agg(
        F.sum("weight").alias("weight")
    )
    large_threads = materialize(
        thread_sizes.filter(col("weight") > thread_bytes).select("thread")
    )
    if large_threads.isEmpty():
        return _link_small_threads(parsed)
    large_threads, same_thread = broadcast_if_small(large_threads), col(
        "key.conv_id"
    ).eqNullSafe(col("thread"))
    small_df, large_df = (
        parsed.join(large_threads, same_thread, how)
        for how in ("left_anti", "left_semi")
    )
    return _link_small_threads(small_df).unionByName(_link_large_threads(large_df))


def format_conversations(
    linked: DataFrame,
    template: str = CHAT_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render each branch from :func:`link_replies` as one row, splitting long branches into rows numbered by ``part``.

    Each row has the turn it replies to (``answers``), its ``turns`` in reply order, ``n_messages``, the number of
    messages linked by a quote (``n_quoting``), and the ``text`` rendered with ``template``.
    """
    rendered = format_string(template, "role", "content").alias("rendered")
    parts = linked.groupBy(
        "conv_id", "branch", floor(col("position") / messages_per_part).alias("part")
    )
    sorted_messages = sort_array(
        collect_list(struct("position", "turn", "reply_to", rendered))
    )
    return parts.agg(
        sorted_messages[0]["reply_to"].alias("answers"),
        sorted_messages["turn"].alias("turns"),
        count("*").alias("n_messages"),
        count("quote_level").alias("n_quoting"),
        array_join(sorted_messages["rendered"], "").alias("text"),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into a send-order ``key``, ``role``, ``blocks``, ``passages`` and estimated size (``weight``)."""
    passage_type = pa.struct(
        {
            "fingerprint": pa.int64(),
            "level": pa.int32(),
            "length": pa.int32(),
            "block": pa.int32(),
        }
    )
    result_type = pa.struct(
        {"blocks": pa.list_(pa.string()), "passages": pa.list_(passage_type)}
    )

    @batch_udf(
        "blocks array<string>, passages array<struct<fingerprint: long, level: int, length: int, block: int>>"
    )
    def parse(texts: pa.Array) -> pa.Array:
        sentinels = [Passage(0, 0, 0, -1), Passage(0, _UNQUOTED, 0, -1)]
        rows = []
        for blocks in map(parse_blocks, as_list(texts)):
            rows.append(
                (
                    ["".join(line.raw for line in lines) for lines in blocks],
                    [*passages(blocks), *sentinels],
                )
            )
        return pa.array(rows, result_type)

    filled = limit_arrow_batch_size(messages).select("conv_id", "turn", "role", "text")
    filled = filled.fillna({"role": UNKNOWN_ROLE, "text": ""})
    key = struct("conv_id", "turn", xxhash64("role", "text").alias("tie"))
    parsed = filled.select(
        key.alias("key"), "role", parse("text").alias("parsed")
    ).select("key", "role", "parsed.*")
    size_bytes = F.size("passages").cast("long") * _PASSAGE_BYTES + octet_length(
        concat_ws("", "role", "blocks")
    )
    return parsed.withColumn("weight", size_bytes)


def _build_link_columns(
    message: Column,
    parent: Column,
    level: Column,
    head: Column,
    position: Column,
    quotes: Column,
) -> list[Column]:
    """Build the :func:`link_replies` output columns after ``conv_id``. ``parent`` and ``head`` are message keys."""
    content_indices = array_except(
        transform(message["blocks"], lambda _, i: i), coalesce(quotes, array())
    )
    content = array_join(transform(content_indices, lambda i: message["blocks"][i]), "")
    return [
        xxhash64(head).alias("branch"),
        position.alias("position"),
        message["key"]["turn"].alias("turn"),
        message["role"].alias("role"),
        parent["turn"].alias("reply_to"),
        when(level != _UNQUOTED, level).alias("quote_level"),
        btrim(content, lit("\r\n")).alias("content"),
    ]


def _link_small_threads(parsed: DataFrame) -> DataFrame:
    """Link size-bounded threads with a single shuffle. The Python UDF receives passage fingerprints, not text."""
    link_type = pa.struct(
        zip(
            _ReplyLink._fields,
            [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int32())],
        )
    )

    @batch_udf(
        "array<struct<parent: int, level: int, head: int, position: long, quotes: array<int>>>"
    )
    def compute_links(threads: pa.Array) -> pa.Array:
        passage_lists = threads.flatten()
        passage_rows = zip(
            *(field.to_numpy().tolist() for field in passage_lists.flatten().flatten())
        )
        messages = (
            list(islice(passage_rows, size))
            for size in as_list(passage_lists.value_lengths())
        )
        links = [
            _link_thread(islice(messages, size))
            for size in as_list(threads.value_lengths())
        ]
        return pa.array(links, pa.list_(link_type))

    def build_row(message: Column, link: Column) -> Column:
        parent, head = (
            get("messages", link[name])["key"] for name in ("parent", "head")
        )
        return struct(
            *_build_link_columns(
                message, parent, link["level"], head, link["position"], link["quotes"]
            )
        )

    by_thread = parsed.withColumn("conv_id", col("key.conv_id"))
    by_thread = by_thread.repartition(
        get_task_count(parsed.sparkSession), "conv_id"
    ).dropDuplicates(["conv_id", "key"])
    sorted_messages = sort_array(
        collect_list(struct("key", "role", "blocks", "passages"))
    )
    threads = by_thread.groupBy("conv_id").agg(sorted_messages.alias("messages"))
    return threads.select(
        "conv_id",
        inline(zip_with("messages", compute_links("messages.passages"), build_row)),
    )


def _link_thread(
    messages: Iterable[Sequence[tuple[int, int, int, int]]],
) -> list[_ReplyLink]:
    """Match each message's quoted passages to their latest sources and pick the top-ranked source as its parent."""
    latest_source, replied_to, links = {}, set(), []
    for index, message_passages in enumerate(messages):
        quoted_chars, quote_blocks = Counter(), set()
        for fingerprint, level, length, block in message_passages:
            if level and fingerprint in latest_source:
                quoted_chars[level, latest_source[fingerprint]] += length
                quote_blocks.add(block)
        latest_source.update(
            (fingerprint, index)
            for fingerprint, level, _, _ in message_passages
            if not level
        )
        level, parent = max(
            quoted_chars,
            key=lambda source: (-source[0], quoted_chars[source], source[1]),
            default=(None, None),
        )
        if parent is None or parent in replied_to:
            links.append(_ReplyLink(parent, level, index, 0, list(quote_blocks)))
        else:
            links.append(
                _ReplyLink(
                    parent,
                    level,
                    links[parent].head,
                    links[parent].position + 1,
                    list(quote_blocks),
                )
            )
        replied_to.add(parent)
    return links


def _link_large_threads(parsed: DataFrame) -> DataFrame:
    """Link threads of any size by exploding their passages into rows."""
    parsed = materialize(parsed.dropDuplicates(["key"]))
    source_aggs = to_aliased_columns(length="sum(length)", quotes="collect_set(block)")
    sources = (
        _find_quote_sources(parsed).groupBy("key", "source", "level").agg(*source_aggs)
    )
    best_match = "max(struct(-level AS height, length, source))"
    parent_aggs = to_aliased_columns(
        parent=f"{best_match}.source",
        level=f"-{best_match}.height",
        quotes="flatten(collect_list(quotes))",
    )
    replies = materialize(sources.groupBy("key").agg(*parent_aggs))
    linked = parsed.join(
        _resolve_reply_chains(parsed.select("key"), replies), "key"
    ).join(replies, "key", "left")
    return linked.select(
        "key.conv_id",
        *_build_link_columns(
            struct("key", "role", "blocks"), *map(col, _ReplyLink._fields)
        ),
    )


def _find_quote_sources(parsed: DataFrame) -> DataFrame:
    """As-of join each quoted passage to its ``source``: the latest earlier message that contains it unquoted."""
    exploded = parsed.select("key", inline("passages")).withColumn(
        "passage", struct("key.conv_id", "fingerprint")
    )
    exploded = exploded.select(
        "passage",
        "key",
        (col("level") == 0).alias("is_own"),
        "level",
        "length",
        "block",
    )
    partitioned = exploded.repartitionByRange(
        get_task_count(parsed.sparkSession), "passage", "key", "is_own"
    )
    partitioned = materialize(partitioned.withColumn("segment", spark_partition_id()))

    source = when(col("is_own"), struct("passage", "key"))
    # One row per partition, used to carry the last source forward across partition boundaries.
    last_sources = partitioned.groupBy("segment").agg(F.max(source).alias("tail"))
    preceding_window = Window.orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_in = last_sources.select(
        "segment", F.max("tail").over(preceding_window).alias("carried")
    )

    running_window = (
        Window.partitionBy("segment", "passage")
        .orderBy("key", "is_own")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    quotes = partitioned.withColumn(
        "holder", last(source, True).over(running_window)
    ).filter("NOT is_own")
    quotes = quotes.join(broadcast(carry_in), "segment").withColumn(
        "holder", coalesce("holder", "carried")
    )
    matched = quotes.filter("holder.passage = passage")
    return matched.selectExpr("key", "holder.key AS source", "level", "length", "block")


def _resolve_reply_chains(keys: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each message's ``key``, chain ``head`` and ``position``. Each pass materializes only unresolved rows."""
    first_replies = replies.groupBy("parent").agg(F.min("key").alias("key"))
    links = keys.join(first_replies, "key", "left")
    init_exprs = [
        "coalesce(parent, key) AS head",
        "bigint(parent IS NOT NULL) AS position",
        "parent IS NULL AS done",
    ]
    state = materialize(links.selectExpr("key", *init_exprs))
    resolved = state.filter("done")
    pending = state.filter("NOT done")
    while not pending.isEmpty():
        next_hops = resolved.union(pending).toDF(
            "head", "next_head", "steps", "next_done"
        )
        joined = next_hops.join(broadcast_if_small(pending), "head")
        state = materialize(
            joined.selectExpr("key", "next_head", "position + steps", "next_done").toDF(
                *state.columns
            )
        )
        resolved = resolved.union(state.filter("done"))
        pending = state.filter("NOT done")
    return resolved.drop("done")
