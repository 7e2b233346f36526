"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from closecast.functions.sql import to_aliased_columns
from closecast.llm.batches import lists_to_matrix
from closecast.llm.rows import text_digest
from closecast.operators.skew import number_rows, range_partition
from closecast.runtime import materialize, get_task_count

log = logging.getLogger(__name__)

# Dot product weights for bytes, tokens and rows. Bytes take priority when not all three can be balanced.
LOAD_WEIGHTS = (64.0, 16.0, 1.0)

GROUPS_PER_LANE = 32_768

# A group is heavy if it exceeds this fraction of a shard in any metric, so there are at most 3 * 64 per shard.
_HEAVY_GROUP_FRACTION = 1 / 64


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    keep_cols: Sequence[Column | str] = ("doc_id",),
    n_tokens: Column | None = None,
    groups_per_lane: int = GROUPS_PER_LANE,
) -> DataFrame:
    """Return ``keep_cols`` plus ``size``, ``n_tokens``, ``shard`` and ``slot``, replacing columns of the same name.

    Size is the text's UTF-8 length plus a separator byte. Tokens are whitespace-delimited words unless ``n_tokens`` is
    given. Identical texts (null counts as empty) form a group and always share a shard. A group with more bytes than an
    even share gets a dedicated shard and logs a warning, and the remaining shards are balanced among themselves.
    ``slot`` is the zero-based row position within a shard, in a deterministic pseudorandom order. Duplicate rows and
    rows with a null id each get their own slot. Empty input returns no rows.

    The few heavy groups are packed first, on the driver. The rest are hash-partitioned into lanes of about
    ``groups_per_lane`` groups, and each lane is packed into its share of the remaining capacity.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    n_tokens = regexp_count("text", lit(r"\S+")) if n_tokens is None else n_tokens
    columns = {
        "kept": struct(*keep_cols),
        "digest": text_digest(),
        "draw": xxhash64("doc_id"),
        "size": coalesce(octet_length("text"), lit(0)).cast("long") + 1,
        "n_tokens": coalesce(n_tokens, lit(0)).cast("long"),
        "row": monotonically_increasing_id(),
    }
    rows = materialize(
        docs.select(*(column.alias(name) for name, column in columns.items()))
    )
    load = array(F.sum("size"), F.sum("n_tokens"), count("*")).cast("array<double>")
    groups = materialize(rows.groupBy("digest").agg(load.alias("load")))
    assignments = materialize(
        _assign_groups_to_shards(groups, n_shards, groups_per_lane)
    )

    assigned = rows.join(assignments, "digest")
    sort_cols = ["draw", "digest", "row"]
    numbered = number_rows(
        range_partition(assigned, ["shard", *sort_cols]),
        "slot",
        ["shard"],
        ", ".join(sort_cols),
    )
    added_cols = ["size", "n_tokens", "shard", "slot"]
    passthrough_cols = [
        name
        for name in rows.schema["kept"].dataType.names
        if name.lower() not in added_cols
    ]
    return numbered.select(
        *(col("kept")[name].alias(name) for name in passthrough_cols), *added_cols
    )


def write_shards(
    docs: DataFrame, n_shards: int, path: str, n_tokens: Column | None = None
) -> None:
    """Write all columns to new Parquet partitions ``path/shard=N``. Reading files in name order gives slot order."""
    assigned = assign_shards(docs, n_shards, ["*"], n_tokens)
    partitioned = assigned.repartitionByRange(
        get_task_count(docs.sparkSession), "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def compute_shard_loads(assigned: DataFrame, n_shards: int) -> DataFrame:
    """Aggregate :func:`assign_shards` output by shard: ``size``, ``n_tokens``, ``n_rows`` and bytes above the mean."""
    loads = assigned.groupBy("shard").agg(
        *to_aliased_columns(
            size="sum(size)", n_tokens="sum(n_tokens)", n_rows="count(*)"
        )
    )
    return loads.withColumn("excess", expr(f"size - sum(size) OVER () / {n_shards}"))


def pack_bins(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Assign each load to the bin whose remaining ``capacity`` (updated in place) has the highest dot product with it.

    Loads are packed in descending order of their largest metric. For short texts that is the row count, so they come
    last in mixed sizes and fill each bin's gaps. Returns bin indices. Ties go to the earlier load and the lower bin.
    """
    weighted = loads * LOAD_WEIGHTS
    bins = np.zeros(len(loads), np.int32)
    for row in np.argsort(-loads.max(axis=1), kind="stable").tolist():
        bins[row] = best_bin = (capacity @ weighted[row]).argmax()
        capacity[best_bin] -= loads[row]
    return bins


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, groups_per_lane: int
) -> DataFrame:
    """Return each group's ``digest`` and ``shard``. Loads are normalised so that each shared shard has capacity 1."""
    n_metrics = len(LOAD_WEIGHTS)
    n_groups, *totals = groups.agg(
        count("*"), *(F.sum(col("load")[n]) for n in range(n_metrics))
    ).first()
    remaining_load = np.array([total or 0.0 for total in totals])
    oversized = []
    for group in (
        groups.orderBy(col("load")[0].desc(), "digest").limit(n_shards - 1).collect()
    ):
        if group.load[0] <= remaining_load[0] / (n_shards - len(oversized)):
            break
        log.warning(
            "shard %d holds one text, at %.2f even shares",
            len(oversized),
            group.load[0] * n_shards / totals[0],
        )
        remaining_load -= group.load
        oversized.append(bytes(group.digest))
    shared_shards = np.arange(len(oversized), n_shards, dtype=np.int32)
    unassigned = groups.filter(~col("digest").isin(oversized))
    per_shard = np.maximum(remaining_load, 1) / len(shared_shards)
    is_heavy = (
        greatest(
            *(col("load")[n] / target for n, target in enumerate(per_shard.tolist()))
        )
        > _HEAVY_GROUP_FRACTION
    )

    heavy = unassigned.filter(is_heavy).toArrow().sort_by("digest")
    capacity = np.ones((len(shared_shards), n_metrics))
    shards = [
        *range(len(oversized)),
        *shared_shards[
            pack_bins(lists_to_matrix(heavy["load"], n_metrics) / per_shard, capacity)
        ],
    ]
    digests = pa.array([*oversized, *heavy["digest"].to_pylist()], pa.binary())
    driver_assignments = pa.table(
        {"digest": digests, "shard": pa.array(shards, pa.int32())}
    )

    capacity = np.maximum(capacity, 1e-12)
    capacity_fractions = capacity / capacity.sum(axis=0)

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("digest")
        lane_loads = lists_to_matrix(lane["load"], n_metrics) / per_shard
        # Rotate the tie-breaking order per lane so that rounding errors do not accumulate on the same shards.
        shard_order = np.roll(np.arange(len(shared_shards)), lane["lane"][0].as_py())
        bins = shard_order[
            pack_bins(
                lane_loads, capacity_fractions[shard_order] * lane_loads.sum(axis=0)
            )
        ]
        return pa.table({"digest": lane["digest"], "shard": shared_shards[bins]})

    n_lanes = math.ceil(max(n_groups, 1) / groups_per_lane)
    lanes = (
        unassigned.filter(~is_heavy)
        .withColumn("lane", pmod(xxhash64("digest"), n_lanes))
        .groupBy("lane")
    )
    lane_assignments = lanes.applyInArrow(pack_lane, "digest binary, shard int")
    return lane_assignments.unionByName(
        groups.sparkSession.createDataFrame(driver_assignments)
    )
