"""Streaming maintenance of all current indicators under new, late and corrected bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closecast.columns import FEATURE_COLUMNS
from closecast.operators import rewind
from closecast.plans.lookups import read_ticker_bars
from closecast.sources.schemas import BAR_FEED, DAILY_BARS, INDICATOR_STATES
from closecast.sources.store import Store
from closecast.streaming.bars import merge_deliveries
from closecast.streaming.sources import (
    arrivals,
    run_until_caught_up,
    persisted,
    get_checkpoint_location,
)

_STREAM_NAME = "indicator_corrections"


def update_states(store: Store, recent_bars: int = rewind.RECENT_BARS) -> None:
    """Update the indicator states with all writes that any job has made to the bars table since the last call.

    The last processed write is recorded after the states are saved. Reprocessing a write is idempotent, because a bar
    only ever overwrites itself.
    """
    bars = store.imported(DAILY_BARS)
    states = store.table(INDICATOR_STATES)
    offset_file = get_checkpoint_location(store, _STREAM_NAME) / "last_write"
    is_initialized = offset_file.exists() and states.exists()
    writes = bars.changes(after=offset_file.read_text() if is_initialized else "")
    if not is_initialized:
        states.replace(
            rewind.replay(rewind.build_full_replay_input(bars.read()), recent_bars)
        )
    elif writes:
        with persisted(
            rewind.with_states(bars.combine(writes), states.read())
        ) as changes:
            incremental_input = rewind.build_incremental_replay_input(
                changes.filter("within_reach")
            )
            full_input = rewind.build_full_replay_input(
                read_ticker_bars(store, changes.filter("NOT within_reach"))
            )
            states.upsert(
                rewind.replay(incremental_input, recent_bars).union(
                    rewind.replay(full_input, recent_bars)
                )
            )
    else:
        return
    offset_file.write_text(writes[-1].folder.name if writes else "")


def stream_indicator_corrections(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    max_files_per_batch: int = 1000,
    recent_bars: int = rewind.RECENT_BARS,
) -> DataFrame:
    """Merge the provider's bar feed as it arrives and maintain all 35 features of each ticker's latest bar.

    Run this instead of ``stream_bar_ingest``. After each micro-batch the values match ``indicator_table`` on the
    merged bars. New bars and changes to a ticker's last ``recent_bars`` bars are applied incrementally from its state.
    Corrections have no age limit: an older one triggers a full replay of that ticker's history.
    """
    store = Store(spark, input_dir, store_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merge_deliveries(store, batch, batch_id)
        update_states(store, recent_bars)

    update_states(store, recent_bars)
    run_until_caught_up(
        store,
        _STREAM_NAME,
        arrivals(store, BAR_FEED, max_files_per_batch).writeStream.foreachBatch(
            process_batch
        ),
    )
    return (
        store.table(INDICATOR_STATES)
        .read()
        .select("ticker", "n_bars", "last_date", *FEATURE_COLUMNS)
    )
