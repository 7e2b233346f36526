"""Streaming jobs that build bars from the provider feed and from individual trades."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closecast.columns import BAR_KEY, BAR_VALUE_COLUMNS
from closecast.functions.sql import with_sql_columns
from closecast.operators import bars, feed, ticks
from closecast.operators.skew import lookup_join
from closecast.plans.ingest import quarantine_rejected
from closecast.runtime import run_in_parallel
from closecast.sources.schemas import (
    BAR_DELIVERIES,
    BAR_FEED,
    DAILY_BARS,
    HOURLY_BARS,
    TRADE_TICKS,
)
from closecast.sources.store import Store
from closecast.sources.tables import get_distinct_days
from closecast.streaming.sources import (
    arrivals,
    run_until_caught_up,
    persisted,
    get_state_store_options,
)


def merge_deliveries(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Upsert the feed records that are newer than the last one applied to each bar.

    Records are marked as applied only after the bars are written, so retrying a failed batch
    rewrites the same bars.
    """
    applied_table = store.table(BAR_DELIVERIES)
    deliveries_df = feed.deliveries(batch)
    days = get_distinct_days(deliveries_df, "bar_date")
    applied_df = applied_table.read(days).selectExpr(
        *BAR_KEY, "struct(fetched_at, feed_id) AS applied"
    )
    is_newer = "applied IS NULL OR struct(fetched_at, feed_id) > applied"
    with persisted(
        lookup_join(deliveries_df, applied_df, BAR_KEY).filter(is_newer)
    ) as updates_df:
        run_in_parallel(
            store.spark,
            lambda: store.table(DAILY_BARS).upsert(
                bars.to_stored_bars(updates_df, store.read(DAILY_BARS, days))
            ),
            lambda: quarantine_rejected(store, batch),
        )
        applied_table.upsert(updates_df)


def stream_bar_ingest(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    max_files_per_batch: int = 1000,
) -> DataFrame:
    """Upsert the provider's feed records into the daily bars table as they arrive, and return that table.

    The latest record for each bar is kept regardless of arrival order, and its ``feed_id`` is returned with
    the bar. Rows without a valid key are quarantined.
    """
    store = Store(spark, input_dir, store_dir)
    feed_df = arrivals(store, BAR_FEED, max_files_per_batch)
    run_until_caught_up(
        store,
        "bar_ingest",
        feed_df.writeStream.foreachBatch(partial(merge_deliveries, store)),
    )
    feed_ids_df = store.table(BAR_DELIVERIES).read().select(*BAR_KEY, "feed_id")
    return (
        store.read(DAILY_BARS)
        .join(feed_ids_df, list(BAR_KEY), "left")
        .select(*BAR_KEY, *BAR_VALUE_COLUMNS, "feed_id")
    )


def filter_on_time_trades(trades_df: DataFrame) -> DataFrame:
    """Return the valid, deduplicated trades that arrived within the lateness limit.

    Lateness is computed from each row's timestamps rather than a watermark, so it is independent of batch boundaries.
    The watermark only controls how long deduplication state is retained. It uses arrival time, which is the same for
    duplicates and cannot be advanced by a trade with a far-future event time.
    """
    on_time_df = ticks.valid(trades_df).filter(
        f"received_at - traded_at <= {ticks.LATENESS_LIMIT}"
    )
    watermarked_df = with_sql_columns(
        on_time_df, arrived="timestamp(received_at)"
    ).withWatermark("arrived", "1 day")
    return watermarked_df.dropDuplicates(["tick_id", "arrived"])


def merge_hours(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch of trades into the hourly bars. Each bar stores its last batch ID, making retries idempotent."""
    table = store.table(HOURLY_BARS)
    with persisted(ticks.summarize(batch, minutes=60)) as batch_bars_df:
        stored_df = table.read(
            get_distinct_days(batch_bars_df, "bar_start")
        ).selectExpr(*HOURLY_BARS.key, "struct(*) AS stored")
        merged_df = with_sql_columns(
            batch_bars_df.join(stored_df, list(HOURLY_BARS.key), "left").filter(
                f"coalesce(stored.batch_id, -1) < {batch_id}"
            ),
            first_tick="least(first_tick, stored.first_tick)",
            last_tick="greatest(last_tick, stored.last_tick)",
            high_price="greatest(high_price, stored.high_price)",
            low_price="least(low_price, stored.low_price)",
            volume="volume + coalesce(stored.volume, 0)",
            n_ticks="n_ticks + coalesce(stored.n_ticks, 0)",
            batch_id=f"{batch_id}L",
        )
        table.upsert(merged_df)


def stream_hourly_bars(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the hourly bars table from a stream of trades, accepting trades up to one day late.

    The table always includes the latest, incomplete hours. Files must arrive in ``received_at`` order, with a
    tolerance of one day. Files within a micro-batch may be in any order.
    """
    store = Store(spark, input_dir, store_dir)
    trades_df = filter_on_time_trades(arrivals(store, TRADE_TICKS, max_files_per_batch))
    options = get_state_store_options(store, TRADE_TICKS, ticks.TRADE_BYTES_PER_TASK)
    run_until_caught_up(
        store,
        "hourly_bars",
        trades_df.writeStream.foreachBatch(partial(merge_hours, store)),
        options=options,
    )
    return ticks.as_bars(store.table(HOURLY_BARS).read())
