"""Byte-level BPE encoding via a table of distinct words, and decoding via a token lookup table."""

from __future__ import annotations

import json
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, struct
from pyspark.sql.types import StringType, StructType
from tokenizers import Tokenizer

from closecast.llm.batches import (
    as_list,
    to_byte_buffer,
    from_byte_buffer,
    map_batches,
    lengths_to_offsets,
)
from closecast.llm.rows import quoted
from closecast.llm.word_table import BLOCK_WORDS, Solver, join_word_values

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 upwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_WORDS_PER_CALL = 2048


class ByteLevelVocabulary:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file. Executors do not need the file."""

    def __init__(self, path: str | Path):
        self.source = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self.source)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        if (
            (spec["model"]["type"], pre_tokenizer.get("type"), spec["normalizer"])
            != ("BPE", "ByteLevel", None)
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            or any(
                token["content"].split() != [token["content"]] for token in added_tokens
            )
        ):
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer, whose words can be encoded one by one"
            )
        self.ids = spec["model"]["vocab"]
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}

    def words(self, text: Column) -> Column:
        """Split text at the same whitespace boundaries as the tokenizer.

        Splits between letters, digits and symbols are left to the tokenizer, as they depend on its Unicode version.
        """
        before_special = "".join(rf"\s+(?=\Q{token}\E)|" for token in self.special_ids)
        return regexp_extract_all(
            text, lit(rf"(?U) ?\S++|{before_special}\s+(?!\S)|\s"), 0
        )

    def pieces(self) -> pa.RecordBatch:
        """Return a lookup table from token id to token bytes."""
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        to_latin = {0x100 + index: code for index, code in enumerate(non_printable)}
        pieces = {
            token_id: piece.translate(to_latin).encode("latin-1")
            for piece, token_id in self.ids.items()
        }
        pieces |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        return pa.record_batch(
            {"id": pa.array(pieces.keys(), pa.int32()), "piece": list(pieces.values())}
        )


def encode(
    docs: DataFrame, vocabulary: ByteLevelVocabulary, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each text, exactly matching the tokenizer's output.

    Spark splits the words, each distinct word of the corpus is encoded once, and its ids are joined back by position.
    Special tokens are recognised in the text but never added, and nothing is truncated or padded. Each input row yields
    one output row, including duplicates and rows with a null id; null and empty texts have no tokens. Empty input
    returns no rows, and other columns are ignored regardless of name.
    """
    tokenizer_json = vocabulary.source
    words = vocabulary.words(coalesce("text", lit("")))
    return join_word_values(
        docs, words, lambda: _build_word_encoder(tokenizer_json), block_words
    ).withColumnRenamed("values", "ids")


def decode(encoded: DataFrame, vocabulary: ByteLevelVocabulary) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, overwriting any existing ``text`` column.

    The vocabulary has a fixed size, so the token lookup table is broadcast and hash-joined locally in each task.
    This avoids both exploding tokens into rows and a shuffle. As in the tokenizer, unknown ids are skipped and invalid
    UTF-8 becomes U+FFFD. Null ids are skipped too, and a null or empty list decodes to an empty string.
    """
    other_cols = encoded.drop("ids", "text").columns
    pieces = encoded.sparkSession.sparkContext.broadcast(vocabulary.pieces())
    passthrough = struct(*map(quoted, other_cols)) if other_cols else lit(True)
    packed = encoded.select(passthrough.alias("row"), col("ids").cast("array<int>"))
    schema = StructType([packed.schema["row"]]).add("text", StringType())
    decoded = map_batches(
        packed,
        lambda batches: (_join_pieces(batch, pieces.value) for batch in batches),
        schema,
    )
    return decoded.select("row.*", "text") if other_cols else decoded.select("text")


def _build_word_encoder(tokenizer_json: str) -> Solver:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(words: tuple[str, ...]) -> pa.ListArray:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(encoding.word_ids, minlength=len(words))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), pa.array(encoding.ids, pa.int32())
        )

    return lambda words: pa.concat_arrays(
        [encode_batch(batch) for batch in batched(words, _WORDS_PER_CALL)]
    )


def _join_pieces(batch: pa.RecordBatch, pieces: pa.RecordBatch) -> pa.RecordBatch:
    piece_indices = pc.index_in(batch["ids"].flatten(), pieces["id"])
    data, piece_offsets = to_byte_buffer(pieces["piece"].take(piece_indices))
    text_offsets = piece_offsets[
        lengths_to_offsets(batch["ids"].value_lengths().fill_null(0).to_numpy())
    ]
    texts = [
        text.decode(errors="replace")
        for text in as_list(from_byte_buffer(data, text_offsets))
    ]
    return pa.record_batch({"row": batch["row"], "text": pa.array(texts, pa.string())})
