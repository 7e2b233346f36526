"""Compute values once per distinct word in a corpus and join them back to every occurrence of that word.

Exploding to one row per occurrence would shuffle several times the corpus size and send hot keys such as "the" to a
single task. The join instead uses pre-aggregated, compressed messages:

1. Documents are grouped into *blocks*. Each block is dictionary-encoded into its distinct words and a *layout* that
   maps each position to a word.
2. Words are hash-partitioned into *buckets*. Each bucket caches its shard of the distinct-word table, computes values
   for uncached words, and responds to each block. A word is sent once per block regardless of its frequency.
3. Each layout is cogrouped with its responses to reassemble the values in document order.

The bucket count scales with the corpus size, and each bucket has its own shuffle partition, so a task holds only one
block or one bucket's shard of the vocabulary.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from closecast.llm.batches import (
    as_list,
    to_byte_buffer,
    deserialize,
    from_byte_buffer,
    map_batches,
    lengths_to_offsets,
    release_memory,
    serialize,
    spread,
)
from closecast.runtime import estimate_input_bytes, get_task_count, compute_task_count

BLOCK_WORDS = 2_000_000
_WORDS_PER_BATCH = 100_000

# Target size of stored text per bucket. The bucket count is capped because each block sends a request to each bucket.
BYTES_PER_BUCKET = 48 << 20
_MAX_BUCKETS_PER_TASK = 64

# Maps each distinct word to a list of non-negative integers.
Solver = Callable[[list[str]], pa.ListArray]

# A message is routed to a bucket (a word lookup request, with the block to reply to) or a block (layout or response).
_REQUEST_DDL = "address string, reply_to string, bucket int, parts array<binary>"
_REQUEST_SCHEMA = pa.schema(
    {
        "address": pa.string(),
        "reply_to": pa.string(),
        "bucket": pa.int32(),
        "parts": pa.list_(pa.binary()),
    }
)


def join_word_values(
    docs: DataFrame,
    words: Column,
    make_solver: Callable[[], Solver],
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``values``, the value lists of its ``words`` concatenated in word order.

    ``words`` must be a non-null array of strings. ``make_solver`` is called once per task that receives words.
    """
    spark = docs.sparkSession
    n_buckets = min(
        compute_task_count(spark, estimate_input_bytes(docs), BYTES_PER_BUCKET),
        _MAX_BUCKETS_PER_TASK * get_task_count(spark),
    )
    routing_keys = _partition_routing_keys(spark, n_buckets)
    schema = StructType(docs.select("doc_id").schema.fields).add(
        "values", ArrayType(IntegerType())
    )
    arrow_schema = to_arrow_schema(schema)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_requests(block, routing_keys)
            for block in _iter_blocks(batches, block_words)
        )

    def assemble_block(layouts: pa.Table, responses: pa.Table) -> pa.Table:
        documents = _assemble_documents(layouts, responses, arrow_schema)
        release_memory()
        return documents

    # Sort so that block boundaries are deterministic across task retries.
    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    messages = map_batches(
        sorted_docs.select("doc_id", words.alias("words")), emit_requests, _REQUEST_DDL
    )
    messages = messages.repartition(n_buckets, "address")
    responses = map_batches(
        messages, lambda batches: _process_requests(batches, make_solver), _REQUEST_DDL
    )
    # spark_partition_id() prevents predicate pushdown, so both branches reuse the shuffle and texts are split once.
    layouts = messages.where(col("reply_to").isNull() | (spark_partition_id() < 0))
    blocks = layouts.groupBy("address").cogroup(responses.groupBy("address"))
    return blocks.applyInArrow(assemble_block, schema)


def _partition_routing_keys(spark: SparkSession, n_partitions: int) -> list[str]:
    """Find one routing key that hashes to each partition.

    Sequential keys would collide, leaving about a third of the partitions empty and giving others several buckets.
    """
    candidates = spark.range(0, 32 * n_partitions, 1, 1).select(
        col("id").cast("string").alias("address")
    )
    key_per_partition = candidates.groupBy(pmod(F.hash("address"), n_partitions)).agg(
        F.min("address")
    )
    return sorted(key for _, key in key_per_partition.collect())


def _compress_ints(values: np.ndarray | pa.Array) -> bytes:
    """Compress 32-bit integers, byte-shuffling them first so that the mostly zero high bytes compress well."""
    return zstandard.compress(
        np.ascontiguousarray(values, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<i4")
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int
) -> Iterator[pa.Table]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch) + len(batch["words"].flatten())
        if size >= block_words:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _assign_buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Assign each word a bucket by hashing all but its last few bytes.

    This co-locates words that differ only in those bytes without letting a common prefix cause skew.
    """
    data, offsets = to_byte_buffer(words)
    lengths = np.diff(offsets)
    lengths = np.minimum(lengths, np.maximum(6, (lengths - 1) // 3 * 3))
    prefixes = from_byte_buffer(
        data[spread(offsets[:-1], lengths)], lengths_to_offsets(lengths)
    )
    return np.fromiter(map(zlib.crc32, as_list(prefixes)), np.int64) % n_buckets


def _build_requests(block: pa.Table, routing_keys: list[str]) -> pa.RecordBatch:
    """Build a block's layout message and the per-bucket lookup requests for its distinct words."""
    encoded = pc.list_flatten(block["words"]).dictionary_encode().combine_chunks()
    codes = encoded.indices.to_numpy()
    # Assign the smallest IDs to the most frequent words to improve compression.
    by_frequency = np.argsort(-np.bincount(codes), kind="stable")
    word_ids = np.argsort(by_frequency).astype(np.int32)[codes]
    words = encoded.dictionary.take(by_frequency).cast(pa.large_binary())
    buckets = _assign_buckets(words, len(routing_keys))

    doc_ids = pa.record_batch({"doc_id": block["doc_id"].combine_chunks()})
    layout = [
        serialize(doc_ids),
        _compress_ints(pc.list_value_length(block["words"])),
        _compress_ints(word_ids),
        _compress_ints(buckets),
    ]
    block_key = xxhash.xxh3_128_hexdigest(
        b"".join([*layout, *(part.tobytes() for part in to_byte_buffer(words))])
    )
    messages = [{"address": block_key, "parts": layout}]

    words = words.take(np.argsort(buckets, kind="stable"))
    used_buckets, sizes = np.unique(buckets, return_counts=True)
    for bucket, start, size in zip(
        used_buckets.tolist(), lengths_to_offsets(sizes), sizes
    ):
        data, offsets = to_byte_buffer(words.slice(start, size))
        parts = [_compress_ints(np.diff(offsets)), zstandard.compress(data.tobytes())]
        messages.append(
            {
                "address": routing_keys[bucket],
                "reply_to": block_key,
                "bucket": bucket,
                "parts": parts,
            }
        )
    return pa.RecordBatch.from_pylist(messages, _REQUEST_SCHEMA)


def _batch_requests(
    batches: Iterator[pa.RecordBatch], get_min_words: Callable[[], int]
) -> Iterator[tuple[list[dict], list[pa.Array]]]:
    """Yield requests and their decoded words, buffering batches until they hold ``get_min_words()`` words."""
    requests, requested_words, n_words = [], [], 0
    for batch in batches:
        for request in batch.filter(batch["reply_to"].is_valid()).to_pylist():
            lengths, data = request.pop("parts")
            requests.append(request)
            requested_words.append(
                from_byte_buffer(
                    np.frombuffer(zstandard.decompress(data), np.uint8),
                    lengths_to_offsets(_decompress_ints(lengths)),
                )
            )
            n_words += len(requested_words[-1])
        if requests and n_words >= get_min_words():
            yield requests, requested_words
            requests, requested_words, n_words = [], [], 0
    if requests:
        yield requests, requested_words


def _process_requests(
    batches: Iterator[pa.RecordBatch], make_solver: Callable[[], Solver]
) -> Iterator[pa.RecordBatch]:
    """Look up the requested words in this task's shard of the distinct-word table, computing and caching any misses.

    Each lookup rehashes the whole table, so requests are buffered until they hold as many words as the table. This
    keeps the total cost proportional to the request volume and memory usage proportional to the table size.
    """
    solver = None
    cached_words, cached_values = pa.array([], pa.large_binary()), pa.array(
        [], pa.large_list(pa.int32())
    )
    for requests, requested_words in _batch_requests(
        batches, lambda: len(cached_words)
    ):
        solver = solver or make_solver()
        distinct_words = pa.chunked_array(requested_words).unique()
        new_words = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, cached_words))
        )
        if len(new_words):
            new_values = solver(as_list(new_words.cast(pa.large_string()))).cast(
                cached_values.type
            )
            cached_words, cached_values = pa.concat_arrays(
                [cached_words, new_words]
            ), pa.concat_arrays([cached_values, new_values])

        cache_indices = pc.index_in(
            pa.chunked_array(requested_words), cached_words
        ).to_numpy()
        responses = []
        for request, indices in zip(
            requests,
            np.split(
                cache_indices, np.cumsum([len(words) for words in requested_words])
            ),
        ):
            values = cached_values.take(indices)
            parts = [
                _compress_ints(values.value_lengths()),
                _compress_ints(values.flatten()),
            ]
            responses.append(
                {
                    "address": request["reply_to"],
                    "bucket": request["bucket"],
                    "parts": parts,
                }
            )
        yield pa.RecordBatch.from_pylist(responses, _REQUEST_SCHEMA)


def _assemble_documents(
    layouts: pa.Table, responses: pa.Table, arrow_schema: pa.Schema
) -> pa.Table:
    """Reassemble one block's documents from its layout and lookup responses.

    Blocks are keyed by content hash, so identical blocks share a group and the output is repeated once per layout.
    """
    doc_ids, *packed = layouts["parts"][0].as_py()
    n_words, word_ids, buckets = map(_decompress_ints, packed)
    parts_by_bucket = dict(
        zip(responses["bucket"].to_pylist(), responses["parts"].to_pylist())
    )
    bucket_values = [
        pa.ListArray.from_arrays(
            lengths_to_offsets(_decompress_ints(lengths)), _decompress_ints(values)
        )
        for lengths, values in (
            parts_by_bucket[bucket] for bucket in np.unique(buckets).tolist()
        )
    ]
    lookup_table = pa.chunked_array(
        bucket_values, pa.list_(pa.int32())
    ).combine_chunks()
    row_by_word_id = np.argsort(np.argsort(buckets, kind="stable"))
    doc_offsets = lengths_to_offsets(n_words)

    values = []
    batch_starts = np.unique(doc_offsets[:-1] // _WORDS_PER_BATCH, return_index=True)[1]
    for start, end in pairwise([*batch_starts, len(n_words)]):
        word_values = lookup_table.take(
            row_by_word_id[word_ids[doc_offsets[start] : doc_offsets[end]]]
        )
        value_offsets = word_values.offsets.take(
            doc_offsets[start : end + 1] - doc_offsets[start]
        )
        values.append(pa.ListArray.from_arrays(value_offsets, word_values.values))
    documents = pa.table(
        [deserialize(doc_ids)["doc_id"], pa.chunked_array(values)], schema=arrow_schema
    )
    return pa.concat_tables([documents] * len(layouts))
