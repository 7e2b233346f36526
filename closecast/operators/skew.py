"""Joins and rankings that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from closecast.functions.sql import with_sql_columns, to_aliased_columns
from closecast.runtime import checkpoint, get_task_count

# A ticker with more readers than this is salted across several tasks.
READERS_PER_SALT = 32

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 16

# Maximum row count for broadcasting a narrow table of keys. At about 100 bytes per row, this is roughly 50 MB.
MAX_BROADCAST_KEYS = 500_000


def is_broadcastable(keys: DataFrame) -> bool:
    return keys.count() <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small, to avoid shuffling the other side of the join."""
    return broadcast(keys) if is_broadcastable(keys) else keys


class FanOutJoin:
    """A salted join between each ticker's rows and its potentially many readers, such as the baskets that contain it.

    A hot ticker multiplies its rows in the join output. Adaptive query execution cannot detect this skew because
    both inputs look balanced. Hot tickers are therefore salted: their readers are hashed to salts by ``spread_by``,
    and their rows are replicated once per salt. All other tickers are joined without replication.
    """

    def __init__(self, readers: DataFrame, spread_by: str = "basket_id"):
        self.spread_by = spread_by
        self.n_tasks = get_task_count(readers.sparkSession)
        n_salts_expr = (
            f"least(ceil(count / {READERS_PER_SALT}), {_SALTS_PER_TASK * self.n_tasks})"
        )
        # A ticker outside the top ``4 * n_tasks`` has at most a quarter of the average task's load and needs no salt.
        # The limit also bounds the size of this table, which is collected to the driver and broadcast.
        self.popular = (
            readers.groupBy("ticker")
            .count()
            .filter(f"count > {READERS_PER_SALT}")
            .orderBy(desc("count"))
            .limit(4 * self.n_tasks)
            .select("ticker", *to_aliased_columns(n_salts=n_salts_expr))
            .toArrow()
        )

    def join(
        self, rows: DataFrame, readers: DataFrame, sizes_known: bool = False
    ) -> DataFrame:
        """Inner-join on ``ticker``. Salting only affects partitioning, so the result is correct for any ``readers``.

        Spark may choose a broadcast join only if ``sizes_known`` is set, meaning both sides are stored tables, because
        it badly underestimates the size of wide computed rows. When it is set, a shuffle is forced only for hot tickers.
        """
        if not self.popular.num_rows:
            return (
                rows.join(readers, "ticker")
                if sizes_known
                else self._shuffled_join(rows, readers, ["ticker"])
            )
        hot_tickers = broadcast(rows.sparkSession.createDataFrame(self.popular))

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            with_salt_counts = df.join(
                hot_tickers, "ticker", "inner" if sizes_known else "left"
            )
            return with_salt_counts.selectExpr(*df.columns, f"{salt_expr} AS salt")

        replicated_rows = add_salt(
            rows, "explode(sequence(0, coalesce(n_salts, 1) - 1))"
        )
        salted_readers = add_salt(
            readers, f"pmod(xxhash64({self.spread_by}), coalesce(n_salts, 1))"
        )
        joined = self._shuffled_join(
            replicated_rows, salted_readers, ["ticker", "salt"]
        ).drop("salt")
        if not sizes_known:
            return joined
        return joined.unionByName(
            rows.join(hot_tickers, "ticker", "left_anti").join(readers, "ticker")
        )

    def _shuffled_join(
        self, rows: DataFrame, readers: DataFrame, key: list[str]
    ) -> DataFrame:
        return rows.repartition(self.n_tasks, *key).join(
            readers.hint("shuffle_hash"), key
        )


def fan_out_join(
    rows: DataFrame, readers: DataFrame, spread_by: str = "basket_id"
) -> DataFrame:
    """Join ``rows`` to ``readers`` with a one-off :class:`FanOutJoin`."""
    return FanOutJoin(readers, spread_by).join(rows, readers)


def lookup_join(
    small_df: DataFrame, large_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join a large table onto a small one. Only matching rows are shuffled if ``small_df`` can be broadcast."""
    key = list(key)
    return small_df.join(
        large_df.join(small_df.select(*key), key, "left_semi"), key, "left"
    )


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order_by: str, limit: int = 1
) -> DataFrame:
    """Return each key's first ``limit`` rows by ``order_by``. Spark applies the group limit before the shuffle."""
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    return (
        with_sql_columns(rows, top_rank=rank_expr)
        .filter(f"top_rank <= {limit}")
        .drop("top_rank")
    )


def range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows into evenly sized range partitions and add the partition ID as ``segment``.

    Range boundaries are sampled, so the result is checkpointed to ensure that every consumer, and every retry after
    an executor loss, sees the same segments.
    """
    partitioned = rows.repartitionByRange(
        get_task_count(rows.sparkSession), *order_by
    ).sortWithinPartitions(*order_by)
    return checkpoint(with_sql_columns(partitioned, segment="spark_partition_id()"))


def number_rows(
    rows: DataFrame, name: str, group: Sequence[str], order_by: str
) -> DataFrame:
    """Number each group's rows from 0 by ``order_by``, without shuffling a whole group into one task.

    ``rows`` must have a ``segment`` column that is non-decreasing in ``order_by``. Rows are numbered within their
    segment and then offset, so the window over a whole group only processes the segments' row counts.
    """
    segment_key = [*group, "segment"]
    partition_clause = f"PARTITION BY {', '.join(group)}" if group else ""
    offsets = (
        rows.groupBy(*segment_key)
        .count()
        .select(
            *segment_key,
            *to_aliased_columns(
                rows_before=f"sum(count) OVER ({partition_clause} ORDER BY segment) - count"
            ),
        )
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(segment_key)} ORDER BY {order_by})"
    )
    numbered = with_sql_columns(
        rows.join(offsets, segment_key),
        **{name: f"rows_before + {row_number_expr} - 1"},
    )
    return numbered.drop("segment", "rows_before")
