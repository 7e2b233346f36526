"""Test that a bar is published exactly once, when the one-day watermark reaches its end, regardless of batching or restarts."""

from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closecast.sources import schemas
from closecast.streaming.closed_bars import stream_closed_bars
from tests.support import (
    INF,
    make_arrow_table,
    write_input_file,
    read_file_contents,
    pieces,
)

DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


def make_trade(tick_id, traded_at, delay=timedelta()):
    timestamps = {"traded_at": traded_at, "received_at": traded_at + delay}
    return {
        "tick_id": tick_id,
        "ticker": "A",
        "price": float(tick_id),
        "quantity": 1,
        **timestamps,
    }


def compute_expected_closed_bars(ticks, minutes):
    valid_ticks = [
        tick
        for tick in ticks
        if None not in tick.values()
        and 0 < tick["price"] < INF
        and tick["quantity"] > 0
    ]
    on_time_ticks = {
        tick["tick_id"]: tick
        for tick in valid_ticks
        if timedelta() <= tick["received_at"] - tick["traded_at"] <= DAY
    }
    max_event_time = max(tick["traded_at"] for tick in on_time_ticks.values())
    interval = timedelta(minutes=minutes)
    trades_by_bar = defaultdict(list)
    for tick in sorted(
        on_time_ticks.values(), key=lambda tick: (tick["traded_at"], tick["tick_id"])
    ):
        midnight = datetime.combine(tick["traded_at"], datetime.min.time())
        bar_start = midnight + (tick["traded_at"] - midnight) // interval * interval
        if min(bar_start + interval, midnight + DAY) + DAY <= max_event_time:
            trades_by_bar[minutes, tick["ticker"], bar_start].append(
                (tick["price"], tick["quantity"])
            )
    bars = ((key, *zip(*trades)) for key, trades in trades_by_bar.items())
    return [
        (*key, prices[0], max(prices), min(prices), prices[-1], sum(sizes), len(sizes))
        for key, prices, sizes in bars
    ]


def test_publishes_exactly_the_closed_bars_after_each_restart(
    spark, awkward, inputs, store_dir
):
    ingested_ticks, output_files = [], {}
    batches = [
        batch.to_pylist()
        for batch in pieces(awkward, schemas.TRADE_TICKS, 3, "received_at")
    ]
    for rows in [*batches, [make_trade(10**9, datetime(2025, 3, 13))]]:
        write_input_file(inputs, schemas.TRADE_TICKS, rows)
        ingested_ticks += rows
        published = stream_closed_bars(spark, inputs, store_dir, [7, 1000]).collect()
        assert sorted(published) == sorted(
            compute_expected_closed_bars(ingested_ticks, 7)
            + compute_expected_closed_bars(ingested_ticks, 1000)
        )
        assert (
            output_files.items()
            <= (
                output_files := read_file_contents(Path(store_dir) / "closed_bars_7min")
            ).items()
        )
    assert {bar.interval_minutes for bar in published} == {7, 1000}

    checkpoint_dir = str(
        Path(store_dir) / "streams" / "closed_bars_7min" / "checkpoint"
    )
    for operator_id in (0, 1):
        assert (
            spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(checkpoint_dir)
            .count()
            == 1
        )


def test_time_boundaries_are_exact_and_batch_replay_is_idempotent(
    spark, inputs, store_dir
):
    start = datetime(2025, 3, 8, 2, 30)
    end = start + timedelta(minutes=5)

    def ingest_and_collect(*trades):
        write_input_file(inputs, schemas.TRADE_TICKS, trades)
        return sorted(
            stream_closed_bars(spark, inputs, store_dir, [5])
            .select("bar_start", "n_ticks")
            .collect()
        )

    future_dated_trade = make_trade(2, end + 9 * DAY, -9 * DAY)
    assert (
        ingest_and_collect(
            make_trade(1, start),
            future_dated_trade,
            make_trade(3, end + DAY - MICROSECOND),
        )
        == []
    )
    uncommitted_ticks = make_arrow_table(schemas.TRADE_TICKS, [make_trade(4, start)])
    pq.write_table(
        uncommitted_ticks,
        inputs / "trade_ticks.parquet" / ".part-being-written.parquet",
    )
    on_time_trade = make_trade(5, end - MICROSECOND, DAY)
    late_trade = make_trade(6, end - MICROSECOND, DAY + MICROSECOND)
    assert ingest_and_collect(on_time_trade, late_trade, make_trade(7, end + DAY)) == [
        (start, 2)
    ]

    # Simulate a crash after the bar is published but before its batch is committed to the checkpoint.
    commits_dir = (
        Path(store_dir) / "streams" / "closed_bars_5min" / "checkpoint" / "commits"
    )
    for file in commits_dir.glob(
        f"*{max(int(file.name) for file in commits_dir.glob('[0-9]*'))}*"
    ):
        file.unlink()
    assert ingest_and_collect(
        make_trade(8, end, DAY), make_trade(9, end + 2 * DAY)
    ) == [(start, 2), (end, 1), (start + DAY, 1)]


@pytest.mark.parametrize("minutes", [0, 1441])
def test_rejects_out_of_range_intervals(spark, awkward, minutes):
    with pytest.raises(ValueError, match="one minute to one day"):
        stream_closed_bars(spark, awkward, intervals=[5, minutes])
