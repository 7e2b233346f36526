"""Streaming aggregation of trades into immutable closed bars, each published exactly once."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from closecast.functions.sql import with_sql_columns
from closecast.operators import ticks
from closecast.runtime import run_in_parallel
from closecast.sources.schemas import TRADE_TICKS, closed_bars_table
from closecast.sources.store import Store
from closecast.sources.tables import load
from closecast.streaming.sources import (
    arrivals,
    run_until_caught_up,
    get_state_store_options,
)


def aggregate_closed_bars(trades_df: DataFrame, minutes: int) -> DataFrame:
    """Aggregate on-time trades into tumbling bars, emitted in append mode once event time is a day past their end.

    Bars are aligned to midnight, but Spark aligns windows to the epoch. The windows and watermark therefore use a
    synthetic event time that pads each day to a whole number of intervals (no padding if the interval divides a day).
    It is truncated to the minute and offset by 0.5 ms, because Spark treats a row exactly on the watermark as late.
    """
    padded_day_minutes = (
        math.ceil(ticks.MINUTES_PER_DAY / ticks.checked_interval(minutes)) * minutes
    )
    minute_expr = f"unix_date(date(traded_at)) * {padded_day_minutes}L + {ticks.minute_of_day('traded_at')}"
    on_time_df = ticks.valid(trades_df).filter(
        f"received_at - traded_at BETWEEN INTERVAL 0 HOURS AND {ticks.LATENESS_LIMIT}"
    )
    grouped_trades = (
        with_sql_columns(
            on_time_df, clock=f"timestamp_micros(({minute_expr}) * 60000000 + 500)"
        )
        .withWatermark("clock", f"{padded_day_minutes} minutes")
        .dropDuplicates(["tick_id", "clock"])
        .groupBy("ticker", window("clock", f"{minutes} minutes"))
    )
    return ticks.as_bars(ticks.summarize_groups(grouped_trades, minutes))


def _publish_closed_bars(
    store: Store, minutes: int, max_files_per_batch: int | None
) -> DataFrame:
    spec = closed_bars_table(minutes)
    bars_df = aggregate_closed_bars(
        arrivals(store, TRADE_TICKS, max_files_per_batch), minutes
    )
    folder = store.folder / spec.name
    writer = (
        with_sql_columns(bars_df, bar_date="date(bar_start)")
        .writeStream.outputMode("append")
        .partitionBy(*spec.partition_by)
    )
    sink = writer.format("parquet").option("path", folder.path)
    options = get_state_store_options(store, TRADE_TICKS, ticks.TRADE_BYTES_PER_TASK)
    run_until_caught_up(
        store, spec.name, sink, emits_on_watermark=True, options=options
    )
    return load(spec, folder).selectExpr(
        f"{minutes} AS interval_minutes", *bars_df.columns
    )


def stream_closed_bars(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    intervals: Sequence[int] = (5, ticks.MINUTES_PER_DAY),
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Publish each finished bar exactly once, at any lengths from one minute to one day, and return all published.

    A trade counts if it was received within a day of being made. A bar closes once any such trade is a day past its
    end, so none can still be missing; until then it is only in the stream's state, and afterwards only in the table
    ``closed_bars_<length>min``. Files must appear in the order in which their trades were received, from 1970 on.
    Those of one batch may be in any order.
    """
    store = Store(spark, input_dir, store_dir)
    unique_intervals = sorted(set(map(ticks.checked_interval, intervals)))
    stream_jobs = (
        partial(_publish_closed_bars, store, minutes, max_files_per_batch)
        for minutes in unique_intervals
    )
    return reduce(DataFrame.union, run_in_parallel(spark, *stream_jobs))
