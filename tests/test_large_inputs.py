"""Tests for large-input behavior: state store selection, task counts and shuffles."""

import gzip
import json
from datetime import timedelta
from pathlib import Path

from closecast.operators import correlation, indicators, rewind, series
from closecast.plans.backup import store_dump, store_restore
from closecast.plans.indicators import directional_movement, indicator_refresh
from closecast.plans.intraday_serving import intraday_monitoring
from closecast.sources import dump, schemas
from closecast.sources.store import Store
from closecast.streaming import sources
from closecast.streaming.bars import stream_hourly_bars
from closecast.streaming.closed_bars import stream_closed_bars
from tests.support import (
    NOON,
    assert_same_rows,
    write_input_file,
    expected,
    make_df,
    pieces,
    get_physical_plan,
    make_random_walk_bars,
)


def assert_uses_rocksdb_across_restart(
    job, spark, awkward, inputs, store_dir, monkeypatch
):
    for batch, limit in zip(
        pieces(awkward, schemas.TRADE_TICKS, 2, "received_at"),
        (0, sources.HEAP_STATE_BYTES),
    ):
        monkeypatch.setattr(sources, "HEAP_STATE_BYTES", limit)
        write_input_file(inputs, schemas.TRADE_TICKS, batch)
        bars = job(spark, inputs, store_dir)
    assert_same_rows(bars, expected(job.__name__, awkward))
    suffixes = {
        file.suffix for file in Path(store_dir).glob("streams/*/checkpoint/state/*/*/*")
    }
    assert ".zip" in suffixes and ".delta" not in suffixes


def test_closed_bars_use_rocksdb_for_large_backlog(
    spark, awkward, inputs, store_dir, monkeypatch
):
    assert_uses_rocksdb_across_restart(
        stream_closed_bars, spark, awkward, inputs, store_dir, monkeypatch
    )


def test_hourly_bars_use_rocksdb_for_large_backlog(
    spark, awkward, inputs, store_dir, monkeypatch
):
    assert_uses_rocksdb_across_restart(
        stream_hourly_bars, spark, awkward, inputs, store_dir, monkeypatch
    )


def test_replay_applies_windows_to_recent_bars_only(spark):
    states = rewind.replay(
        rewind.build_full_replay_input(
            make_df(spark, schemas.DAILY_BARS, make_random_walk_bars("A", 300, 1))
        )
    )
    states_plan, _, history_plan = get_physical_plan(states).partition(
        "FlatMapGroupsInArrow"
    )
    assert "Window" in states_plan and "Window" not in history_plan


def test_pruning_shuffles_bars_and_not_features(spark, as_if_large):
    bars = make_df(spark, schemas.DAILY_BARS, make_random_walk_bars("A", 60, 1))
    watchlist = make_df(
        spark,
        schemas.WATCHLIST,
        [
            {"basket_id": basket_id, "list_pos": 0, "ticker": "A"}
            for basket_id in (0, 1)
        ],
    )
    pruned = correlation.prune_features(
        bars,
        watchlist,
        spark.range(2).selectExpr("id AS basket_id", "array(3, 7) positions"),
    )
    assert "Exchange" not in get_physical_plan(pruned).partition("MapInArrow")[0]
    expected_df = indicators.build_feature_table(bars).selectExpr(
        "explode(array(0L, 1L)) AS basket_id",
        "ticker",
        "bar_date",
        "array(close_price, ema_50) AS feature_values",
    )
    assert_same_rows(pruned, expected_df, tolerance=0)


def test_large_table_is_dumped_as_gzipped_jsonl_and_restored(
    spark, inputs, store_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(dump, "MAX_PLAIN_BYTES", 0)
    write_input_file(
        inputs, schemas.MODEL_VERSIONS, [{"basket_id": 1, "version_no": "7"}]
    )
    dump_dir = tmp_path / "dump"
    store_dump(spark, inputs, store_dir, str(dump_dir))
    (part_file,) = dump_dir.glob("*/part-*")
    assert json.loads(gzip.decompress(part_file.read_bytes()))["version_no"] == "7"
    store_restore(spark, str(dump_dir), store_dir)
    assert (
        Store(spark, dump_dir, store_dir)
        .read(schemas.MODEL_VERSIONS)
        .first()
        .version_no
        == "7"
    )


def test_window_partition_count_scales_with_input_size(spark, inputs, monkeypatch):
    write_input_file(inputs, schemas.DAILY_BARS, make_random_walk_bars("A", 60, 1))
    monkeypatch.setattr(
        series, "BAR_BYTES_PER_TASK", next(inputs.glob("*/part-*")).stat().st_size // 7
    )
    assert directional_movement(spark, inputs).rdd.getNumPartitions() == 8
    write_input_file(inputs, schemas.DAILY_BARS, make_random_walk_bars("B", 60, 2))
    assert directional_movement(spark, inputs).rdd.getNumPartitions() == 16


def make_trades_for_days(ticker: str, n_days: int, trades_per_day: int) -> list[dict]:
    """Generate a trade every five minutes from noon, priced at its 1-based position within the day."""
    timestamps = {
        (day, n): NOON + timedelta(days=-day, minutes=5 * n)
        for day in range(n_days)
        for n in range(trades_per_day)
    }
    return [
        {
            "tick_id": ord(ticker) * 10_000 + day * 100 + index,
            "ticker": ticker,
            "price": index + 1.0,
            "quantity": 1,
        }
        | {"traded_at": timestamp, "received_at": timestamp}
        for (day, index), timestamp in timestamps.items()
    ]


def test_monitoring_pushes_down_filter_on_first_forecast_date(
    spark, inputs, store_dir, written
):
    write_input_file(inputs, schemas.TRADE_TICKS, make_trades_for_days("A", 4, 5))
    model = {
        "interval_minutes": 5,
        "basket_id": 1,
        "model_run_id": "run",
        "ticker": "A",
    }
    forecast = model | {"last_start": NOON, "predicted_price": 2.5}
    store = Store(spark, inputs, store_dir)
    store.table(schemas.INTRADAY_FORECASTS).upsert(
        make_df(spark, schemas.INTRADAY_FORECASTS, [forecast])
    )
    intraday_monitoring(spark, inputs, store_dir, intervals=[5])
    (scan,) = (
        line for plan in written for line in plan.splitlines() if "trade_ticks" in line
    )
    assert f"GreaterThanOrEqual(traded_at,{NOON.date()}T00:00)" in scan
    assert store.read(schemas.INTRADAY_PERFORMANCE_LOG).first().actual_price == 3


def test_indicator_table_is_partitioned_by_month_without_shuffling_features(
    spark, inputs, store_dir, written
):
    write_input_file(inputs, schemas.DAILY_BARS, make_random_walk_bars("A", 60, 1))
    write_input_file(inputs, schemas.BAR_FEED, [])
    indicator_refresh(spark, inputs, store_dir)
    downstream_plans = [
        plan.partition("MapInArrow")[0] for plan in written if "MapInArrow" in plan
    ]
    assert len(downstream_plans) == 2 and not any(
        "Exchange" in plan for plan in downstream_plans
    )
    assert (
        len(list(Path(store_dir).glob("indicators/*-full/month=*/*.zstd.parquet"))) == 3
    )
