"""Group near-duplicate documents using min-max hashing, verifying every match against the full shingle sets.

Exact duplicates are first collapsed into one *node*. Nodes whose signatures match in an LSH band share a *bucket*. A
bucket may hold a third of the corpus, so its pairs are never enumerated. Instead, nodes are batched into *tiles* of
bounded size. A task finds all edges within a tile with one matrix product and returns their spanning forest:

1. Each node shares a tile with its *hub*, the smallest node in any of its buckets. This needs only one copy of its
   text and connects nearly every group.
2. A bucket that still spans several components is unresolved. Its *outliers* (``is_stray``), the nodes outside its
   largest component, share a tile with every other member. Heavily overlapping buckets are merged first to avoid
   repeated comparisons. A candidate is skipped only if it is already connected or provably below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from closecast.llm.batches import batch_udf, matrix_to_lists, map_batches
from closecast.llm.components import connected_components
from closecast.llm.rows import broadcast_if_small, join_on_doc_key, quoted, text_digest
from closecast.llm.shingles import MinMaxBanding, count_shared_shingles, shingle_hashes
from closecast.runtime import materialize, materialize_and_release, get_task_count

# Per-node overhead added to the text size. Bounds the number of nodes in a tile, and thus the size of its matrix.
_NODE_BYTES = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``
    percent. Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words is a single shingle.
    LSH banding misses a pair exactly at the threshold with probability ``miss_rate``, and more similar pairs far less
    often. A tile holds two chunks of about ``chunk_bytes`` each.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    chunk_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range")


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's own
    id. Null, empty and blank texts have no shingles and match nothing. Duplicate rows get the same result. Rows that
    share only an id are different documents. A row with a null id can connect other rows, but its id sorts last. Empty
    input produces no rows. Other columns are ignored regardless of their names.
    """
    grouped = _assign_duplicate_groups(docs, config)
    component_id = col("leader.doc_id").alias("component_id")
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id,
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`near_duplicate_groups`, with all its columns.

    Ties are broken by the smaller text digest. Rows with the same id and digest are deduplicated.
    """
    # Materialize so that the aggregation does not reuse the last join's partitioning, which would prevent Spark from
    # splitting partitions skewed by a frequent text.
    grouped = materialize(_assign_duplicate_groups(docs, config))
    key_counts = grouped.groupBy(
        "doc_id", "digest", (col("leader") == _dedup_sort_key()).alias("leads")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    unique_docs = join_on_doc_key(
        docs, duplicate_keys.select("doc_id", "digest"), "left_anti"
    )
    tied_keys = duplicate_keys.filter("leads").select("doc_id", "digest")
    if tied_keys.isEmpty():
        return unique_docs
    row = struct(*map(quoted, docs.columns))
    tied_docs = join_on_doc_key(docs, tied_keys, "left_semi").groupBy(
        "doc_id", text_digest()
    )
    return unique_docs.union(
        tied_docs.agg(min_by(row, xxhash64(to_json(row))).alias("row")).select("row.*")
    )


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "digest")


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``digest`` and ``n_shingles``, with its group's minimum sort key as ``leader``."""
    docs = docs.select("doc_id", "text")
    signatures = materialize(_compute_signatures(docs, config))
    signature_aggs = (
        first(name).alias(name) for name in ("weight", "n_shingles", "buckets")
    )
    nodes = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *signature_aggs)
    )
    # Sort so that node ids are deterministic across task retries.
    nodes = materialize(
        nodes.sortWithinPartitions("digest").withColumn(
            "node", monotonically_increasing_id()
        )
    )

    roots = materialize_and_release(
        docs.sparkSession, lambda: _link_nodes(docs, nodes, config)
    )
    nodes_with_roots = materialize(
        _with_roots(nodes.select("node", "doc_id", "digest"), roots)
    )
    leaders = nodes_with_roots.groupBy("root").agg(
        F.min(_dedup_sort_key()).alias("leader")
    )
    leaders_by_digest = materialize(
        nodes_with_roots.join(materialize(leaders), "root").select("digest", "leader")
    )
    leader_or_self = coalesce("leader", _dedup_sort_key()).alias("leader")
    return signatures.join(leaders_by_digest, "digest", "left").select(
        "doc_id", "digest", "n_shingles", leader_or_self
    )


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    banding = MinMaxBanding.for_threshold(config.percent / 100, config.miss_rate)

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = shingle_hashes(batch["text"], config.shingle_words)
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
            )
            yield with_counts.append_column(
                "buckets", matrix_to_lists(banding.buckets(shingle_sets))
            )

    size_bytes = octet_length("text").cast("long") + _NODE_BYTES
    keyed_docs = docs.select(
        "doc_id", text_digest().alias("digest"), size_bytes.alias("weight"), "text"
    )
    schema = (
        StructType(keyed_docs.schema.fields[:-1])
        .add("n_shingles", LongType())
        .add("buckets", ArrayType(LongType()))
    )
    return map_batches(keyed_docs, add_signatures, schema)


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(roots), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _link_nodes(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and its component's ``root`` for each node connected to a smaller one."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    sizes = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("n_nodes")
    )
    members = materialize(
        node_buckets.join(
            broadcast_if_small(materialize(sizes.filter("n_nodes > 1"))), "bucket"
        )
    )
    hub_assignments = members.groupBy("node").agg(F.min("hub").alias("hub"))
    candidates = materialize(nodes.drop("buckets").join(hub_assignments, "node"))
    candidate_docs = join_on_doc_key(
        docs, candidates.select("doc_id", "digest", "node"), "inner"
    )
    texts = materialize(candidate_docs.select("node", "text").distinct())

    hub_assignments = candidates.select(
        col("hub").alias("group"), "node", "weight", lit(False).alias("is_stray")
    )
    hubs = hub_assignments.join(
        candidates.select(col("hub").alias("node")).distinct(), "node"
    )
    hubs = hubs.withColumns({"group": col("node"), "is_stray": lit(True)})
    hub_tiles = materialize(
        _build_comparison_tiles(
            materialize(hub_assignments.filter("node != group").unionByName(hubs)),
            config,
        )
    )
    roots = connected_components(_verify_candidates(hub_tiles, texts, config))

    sizes = candidates.select("node", "weight", "n_shingles")
    unresolved = materialize(
        _group_unresolved_buckets(_with_roots(members, roots)).join(sizes, "node")
    )
    if unresolved.isEmpty():
        return roots
    groups = _merge_overlapping_groups(
        _prune_unlinkable_members(unresolved, texts, config), config
    )
    tiles = _build_comparison_tiles(groups, config).join(
        hub_tiles, "nodes", "left_anti"
    )
    return connected_components(
        roots.unionByName(_verify_candidates(materialize(tiles), texts, config))
    )


def _group_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of unresolved buckets, with the root of each bucket's largest component as ``group``."""
    component_sizes = members.groupBy("bucket", "root").count()
    largest = F.max(struct("count", (-col("root")).alias("negated")))
    buckets = component_sizes.groupBy("bucket").agg(
        (-largest["negated"]).alias("group"), count("*").alias("n_roots")
    )
    unresolved = members.join(
        broadcast_if_small(materialize(buckets.filter("n_roots > 1"))), "bucket"
    )
    return (
        unresolved.select("group", "node", "root")
        .distinct()
        .withColumn("is_stray", col("root") != col("group"))
    )


def _prune_unlinkable_members(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop outliers that cannot match a node in another component, so that no tiles are built for them.

    Only shingles that occur in several components can contribute to such a match. Most documents that just quote a
    common passage, and most heavily edited copies, have too few of these to match even the group's smallest member.
    """

    @batch_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = shingle_hashes(texts, config.shingle_words)
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
        )

    node_texts = (
        members.groupBy("node", "root")
        .agg(F.max("is_stray").alias("is_stray"))
        .join(texts, "node")
    )
    node_shingles = materialize(
        node_texts.select(
            "node",
            "root",
            "is_stray",
            explode(extract_shingles("text")).alias("shingle"),
        )
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("crosses")
    )
    shared_shingles = node_shingles.filter("is_stray").join(
        materialize(shingle_flags.filter("crosses")), "shingle", "left_semi"
    )
    max_overlaps = shared_shingles.groupBy("node").agg(count("*").alias("overlap"))

    min_sizes = materialize(
        members.groupBy("group").agg(F.min("n_shingles").alias("smallest"))
    )
    outliers = (
        members.filter("is_stray")
        .join(min_sizes, "group")
        .join(max_overlaps, "node", "left")
        .fillna(0, ["overlap"])
    )
    min_union_size = (
        col("n_shingles") + greatest("smallest", "overlap") - col("overlap")
    )
    unlinkable = outliers.filter(100 * col("overlap") < config.percent * min_union_size)
    return materialize(members.join(unlinkable, ["group", "node"], "left_anti"))


def _compute_group_sizes(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Count each ``group``'s outlier chunks, its other chunks, and the node copies needed across its tiles."""

    def count_chunks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, least("weight", lit(chunk_bytes))).otherwise(0))
            / chunk_bytes
        )

    chunk_bytes = config.chunk_bytes
    is_outlier = col("is_stray")
    n_outlier_chunks = count_chunks(is_outlier)
    n_main_chunks = count_chunks(~is_outlier)
    n_copies = (
        count_if(is_outlier) * (n_outlier_chunks + n_main_chunks - 1)
        + count_if(~is_outlier) * n_outlier_chunks
    )
    return members.groupBy("group").agg(
        n_outlier_chunks.alias("n_stray"),
        n_main_chunks.alias("n_main"),
        n_copies.alias("n_copies"),
    )


def _merge_overlapping_groups(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Merge each cluster (``cloud``) of groups connected by shared members, if its tiles then need fewer node copies.

    Pages from one template appear in dozens of groups with mostly the same members. Chains of small groups stay separate.
    """
    node_groups = members.groupBy("node").agg(
        F.min("group").alias("first"), collect_list("group").alias("groups")
    )
    clusters = connected_components(
        node_groups.select(explode("groups"), "first").toDF("node", "root")
    )
    if clusters.isEmpty():
        return members
    clustered = members.join(
        broadcast_if_small(clusters.toDF("group", "cloud")), "group", "left"
    )
    clustered = materialize(clustered.withColumn("cloud", coalesce("cloud", "group")))
    merged_columns = {"group": col("cloud"), "is_stray": col("root") != col("cloud")}
    merged = clustered.withColumns(merged_columns).distinct()

    unmerged_costs = _compute_group_sizes(clustered, config).join(
        clustered.select("group", "cloud").distinct(), "group"
    )
    negated_merged_costs = _compute_group_sizes(merged, config).selectExpr(
        "group AS cloud", "-n_copies"
    )
    savings = (
        unmerged_costs.select("cloud", "n_copies")
        .union(negated_merged_costs)
        .groupBy("cloud")
        .agg(F.sum("n_copies").alias("saved"))
    )
    with_savings = clustered.join(
        broadcast_if_small(materialize(savings.filter("saved > 0"))), "cloud", "left"
    )
    updates = {
        name: when(col("saved") > 0, value).otherwise(col(name))
        for name, value in merged_columns.items()
    }
    return materialize(
        with_savings.withColumns(updates).select(members.columns).distinct()
    )


def _build_comparison_tiles(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build distinct ``nodes`` lists so that each ``is_stray`` node shares one with every other member of its group."""
    sizes = _compute_group_sizes(members, config)
    is_outlier = col("is_stray")
    node_hash = xxhash64("node")
    n_outlier_chunks = col("n_stray")
    n_main_chunks = col("n_main")
    chunk = when(is_outlier, pmod(node_hash, n_outlier_chunks)).otherwise(
        n_outlier_chunks + pmod(node_hash, n_main_chunks)
    )
    partner_chunks = sequence(
        lit(0), n_outlier_chunks - 1 + when(is_outlier, n_main_chunks).otherwise(0)
    )
    assignments = members.join(
        broadcast_if_small(materialize(sizes.filter(n_outlier_chunks > 0))), "group"
    )
    assignments = assignments.select(
        "group", "node", chunk.alias("chunk"), explode(partner_chunks).alias("partner")
    )
    chunk_pair = least("chunk", "partner"), greatest("chunk", "partner")
    tiles = assignments.filter("chunk != partner").groupBy("group", *chunk_pair)
    return (
        tiles.agg(sort_array(collect_list("node")).alias("nodes"))
        .select("nodes")
        .distinct()
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Link nodes by exact Jaccard similarity within each tile and return each ``node`` with its local ``root``."""

    def find_components(tile: pa.Table) -> pa.Table:
        overlaps = count_shared_shingles(
            tile["text"].combine_chunks(), config.shingle_words
        )
        sizes = overlaps.diagonal()
        adjacency = 100 * overlaps >= config.percent * (
            sizes[:, None] + sizes - overlaps
        )
        roots = np.arange(len(tile))
        while not np.array_equal(
            roots, min_roots := np.where(adjacency, roots, len(tile)).min(axis=1)
        ):
            roots = min_roots[min_roots]
        return pa.table({"node": tile["node"], "root": tile["node"].take(roots)})

    keyed_tiles = tiles.withColumn("tile", md5(col("nodes").cast("string")))
    tile_texts = keyed_tiles.select("tile", explode("nodes").alias("node")).join(
        texts, "node"
    )
    by_tile = tile_texts.repartition(
        get_task_count(tiles.sparkSession), "tile"
    ).groupBy("tile")
    return by_tile.applyInArrow(find_components, "node long, root long")
