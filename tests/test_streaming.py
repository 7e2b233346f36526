"""Tests that streams produce the same tables regardless of micro-batch boundaries, failures and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from closecast.sources import schemas
from closecast.sources.store import Store
from closecast.sources.tables import KeyedTable
from closecast.streaming.bars import stream_bar_ingest, stream_hourly_bars
from closecast.streaming.indicators import stream_indicator_state
from closecast.streaming.predictions import (
    stream_latest_predictions,
    stream_prediction_scoring,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    write_input_file,
    expected,
    make_df,
    pieces,
    make_random_walk_bars,
    read_input,
)


def fail_once_then_resume(monkeypatch, failing_table, run_stream):
    """Fail a stream after it writes a table but before it commits the batch, then restart it."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        if table.spec == failing_table:
            raise RuntimeError("killed by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed by the test"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        run_stream()
    return run_stream()


def test_latest_predictions_handle_out_of_order_writes(
    spark, awkward, inputs, store_dir, monkeypatch
):
    write_input_file(
        inputs, schemas.PREDICTIONS, read_input(awkward, schemas.PREDICTIONS)
    )
    for batch in pieces(awkward, schemas.PREDICTION_WRITES, 10):
        write_input_file(inputs, schemas.PREDICTION_WRITES, batch)
    result = fail_once_then_resume(
        monkeypatch,
        schemas.LATEST_PREDICTIONS,
        lambda: stream_latest_predictions(
            spark, inputs, store_dir, max_files_per_batch=1
        ),
    )
    assert_same_rows(result, expected("stream_latest_predictions", awkward))


@pytest.mark.parametrize(
    ("job", "spec", "order", "sink"),
    [
        (stream_hourly_bars, schemas.TRADE_TICKS, "received_at", schemas.HOURLY_BARS),
        (
            stream_indicator_state,
            schemas.DAILY_BARS,
            "bar_date",
            schemas.CURRENT_INDICATORS,
        ),
    ],
)
def test_state_is_recovered_after_failures(
    spark, awkward, inputs, store_dir, monkeypatch, job, spec, order, sink
):
    for batch in pieces(awkward, spec, 4, order):
        write_input_file(inputs, spec, batch)
        result = fail_once_then_resume(
            monkeypatch, sink, lambda: job(spark, inputs, store_dir)
        )
    assert_same_rows(result, expected(job.__name__, awkward))


@pytest.mark.parametrize("arrivals", ["PPPBBB", "BBBPPP", "PBBPPB"])
def test_scoring_is_independent_of_arrival_order(
    spark, awkward, inputs, store_dir, arrivals
):
    specs = {"P": schemas.PREDICTIONS, "B": schemas.DAILY_BARS}
    pending_batches = {
        "P": pieces(awkward, specs["P"], 3, "target_date"),
        "B": pieces(awkward, specs["B"], 3, "bar_date"),
    }
    for spec in specs.values():
        write_input_file(inputs, spec, [])
    for side in arrivals:
        write_input_file(inputs, specs[side], pending_batches[side].pop(0))
        result = stream_prediction_scoring(spark, inputs, store_dir)
    assert_same_rows(result, expected("stream_prediction_scoring", awkward))


def test_indicator_stream_reads_store_appends_and_reports_late_bars(
    spark, inputs, store_dir
):
    on_time_bars = make_random_walk_bars("A", 30, 1)
    late_bars = make_random_walk_bars("B", 30, 2)
    write_input_file(inputs, schemas.DAILY_BARS, on_time_bars[:-1] + late_bars[1:])
    stream_indicator_state(spark, inputs, store_dir)
    store = Store(spark, inputs, store_dir)
    store.table(schemas.DAILY_BARS).append(
        make_df(spark, schemas.DAILY_BARS, [on_time_bars[-1], late_bars[0]])
    )
    current = stream_indicator_state(spark, inputs, store_dir)
    assert dict(current.select("ticker", "n_bars").collect()) == {"A": 30, "B": 29}
    assert store.runs(schemas.FINDINGS).read("indicator_stream-1").collect() == [
        (None, "B", "bar_behind_state")
    ]


def test_stream_reads_only_committed_writes(spark, inputs, store_dir):
    write_input_file(inputs, schemas.DAILY_BARS, make_random_walk_bars("A", 5, 1))
    bars = Store(spark, inputs, store_dir).table(schemas.DAILY_BARS)
    for seed, ticker in enumerate("BC", 2):
        bars.append(
            make_df(spark, schemas.DAILY_BARS, make_random_walk_bars(ticker, 5, seed))
        )
    success_marker = Path(bars.changes()[0].folder.path) / "_SUCCESS"
    success_marker.unlink()
    assert index_by_key(
        stream_indicator_state(spark, inputs, store_dir), "ticker"
    ).keys() == {"A", "C"}
    success_marker.touch()
    counts = stream_indicator_state(spark, inputs, store_dir).select("ticker", "n_bars")
    assert dict(counts.collect()) == dict.fromkeys("ABC", 5)
