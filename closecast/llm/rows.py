"""Helpers for sampling a corpus and joining it to per-document results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
)

from closecast.operators.skew import top_n_per_key

# Caps broadcasts at roughly 25 MB, assuming about 100 bytes per row.
MAX_BROADCAST_ROWS = 250_000

_ROWS_PER_SALT_BUCKET = 20


def text_digest() -> Column:
    """Return a 16-byte digest of the ``text`` column, treating null as an empty string."""
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small, so joins avoid shuffling the texts."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_on_doc_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized lookup table keyed by ``doc_id`` and ``digest``.

    The digest distinguishes rows with duplicate or null ids. Only the non-key columns of ``lookup`` are added.
    """
    lookup = broadcast_if_small(
        lookup.withColumn("name", struct("doc_id", "digest")).drop("doc_id", "digest")
    )
    join_key = struct("doc_id", text_digest().alias("digest"))
    return docs.join(lookup, join_key == lookup["name"], how).drop(lookup["name"])


def stratified_sample(df: DataFrame, stratum_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows per value of ``stratum_col``, using the hash in the ``draw`` column.

    Each stratum is salted into buckets with equal quotas, so a large stratum is spread across tasks.
    """
    n_salts = max(limit // _ROWS_PER_SALT_BUCKET, 1)
    return top_n_per_key(
        df.withColumn("lot", pmod("draw", n_salts)),
        [stratum_col, "lot"],
        "draw",
        limit // n_salts,
    )
