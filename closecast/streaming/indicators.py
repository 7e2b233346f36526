"""Recursive indicators updated incrementally from a stream of bars, with fixed-size state per ticker."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from closecast.functions.numeric import nullify_non_finite
from closecast.functions.recurrences import create_indicators
from closecast.functions.sql import with_sql_columns
from closecast.sources.schemas import CURRENT_INDICATORS, DAILY_BARS
from closecast.sources.store import Store
from closecast.streaming.sources import run_until_caught_up, changes, persisted

TRACKED_INDICATORS = ("ema_50", "ema_200", "macd", "rsi", "atr", "obv", "psar")

_INPUT_COLUMNS = ("high_price", "low_price", "close_price", "volume")
_STATE_SCHEMA = (
    "n_bars bigint, last_day bigint, newest array<double>, trackers array<double>"
)
_OUTPUT_SCHEMA = f"ticker string, n_bars bigint, last_day int, passed_over boolean, {' double, '.join(TRACKED_INDICATORS)} double"


def _update_indicator_state(
    key: tuple[str], frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    indicators = create_indicators(TRACKED_INDICATORS)
    n_bars = 0
    last_day = np.iinfo(np.int32).min
    latest_values = dict.fromkeys(TRACKED_INDICATORS, np.nan)
    if state.exists:
        n_bars, last_day, values, saved_state = state.get
        latest_values = dict(zip(TRACKED_INDICATORS, values))
        saved_state = iter(saved_state)
        for indicator in indicators:
            indicator.restore(saved_state)

    # Deduplicate by day, keeping the latest version. Days that the state already covers cannot be reprocessed.
    batch = pd.concat(frames).sort_values("version", ascending=False)
    days, row_indices = np.unique(batch["day"].to_numpy(), return_index=True)
    row_indices, metadata = row_indices[days > last_day], {
        "ticker": key[0],
        "passed_over": bool(days[0] <= last_day),
    }
    if not len(row_indices):
        yield pd.DataFrame(
            [{**metadata, "n_bars": n_bars, "last_day": last_day, **latest_values}]
        )
        return
    bars = {name: batch[name].to_numpy(float)[row_indices] for name in _INPUT_COLUMNS}
    with np.errstate(all="ignore"):
        results = {
            name: values
            for indicator in indicators
            for name, values in indicator.advance(bars).items()
        }
    for name in TRACKED_INDICATORS:
        finite_values = results[name][np.isfinite(results[name])]
        latest_values[name] = (
            float(finite_values[-1]) if len(finite_values) else latest_values[name]
        )

    n_bars = n_bars + len(row_indices)
    last_day = int(days[-1])
    state.update(
        (
            n_bars,
            last_day,
            list(latest_values.values()),
            [value for indicator in indicators for value in indicator.state()],
        )
    )
    yield pd.DataFrame(
        [{**metadata, "n_bars": n_bars, "last_day": last_day, **latest_values}]
    )


def compute_latest_indicators(bars: DataFrame) -> DataFrame:
    """Emit the latest indicators for the tickers in each micro-batch. Bars must arrive in date order."""
    updates = (
        nullify_non_finite(bars, *_INPUT_COLUMNS)
        .selectExpr("ticker", "version", "unix_date(bar_date) AS day", *_INPUT_COLUMNS)
        .groupBy("ticker")
        .applyInPandasWithState(
            _update_indicator_state,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return with_sql_columns(updates, last_date="date_from_unix_date(last_day)")


def save_values(store: Store, batch: DataFrame, batch_id: int) -> None:
    with persisted(batch) as updates:
        store.table(CURRENT_INDICATORS).upsert(updates)
        late_tickers = updates.where("passed_over")
        if not late_tickers.isEmpty():
            store.report(
                f"indicator_stream-{batch_id}",
                with_sql_columns(late_tickers, finding="'bar_behind_state'"),
            )


def stream_indicator_state(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each ticker's latest recursive indicators without rereading its history.

    Only new input files and new writes to the bars table by other jobs are read. A ticker that stops trading keeps
    its row. A backfilled or corrected bar cannot be applied once the state covers its date, so its ticker is reported
    as a finding. Use ``stream_indicator_corrections`` to process such bars.
    """
    store = Store(spark, input_dir, store_dir)
    writer = compute_latest_indicators(
        changes(store, DAILY_BARS)
    ).writeStream.outputMode("update")
    run_until_caught_up(
        store, "indicators", writer.foreachBatch(partial(save_values, store))
    )
    return store.table(CURRENT_INDICATORS).read()
