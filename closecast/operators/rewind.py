"""Incrementally maintain each ticker's latest features using a fixed-size state that supports corrections.

A recursive indicator cannot revise a bar it has already processed, so the state's snapshot of the indicators lags
behind: it covers the ``settled`` bars, and the ``recent`` bars after them are stored as is. Updating a recent bar or
appending a new one restores the snapshot and replays from there. Only older changes need the ticker's full history.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closecast.columns import BAR_VALUE_COLUMNS, INDICATOR_COLUMNS
from closecast.functions.arrays import to_vector
from closecast.functions.recurrences import create_indicators
from closecast.functions.sql import with_sql_columns, to_aliased_columns
from closecast.operators.indicators import (
    LONG_MEMORY_INDICATORS,
    LONGEST_WINDOW,
    with_indicators,
)
from closecast.operators.series import by_ticker, nullify_non_finite_bars
from closecast.operators.skew import lookup_join
from closecast.sources.schemas import INDICATOR_STATES

# About three months of bars, which is further back than providers usually issue corrections.
RECENT_BARS = 64

_REPLAYED_INDICATORS = (*LONG_MEMORY_INDICATORS, "cci")
_ROLLING_INDICATORS = tuple(
    name for name in INDICATOR_COLUMNS if name not in _REPLAYED_INDICATORS
)
_BAR_COLUMNS = ("bar_date", *BAR_VALUE_COLUMNS)


def with_states(changed_bars: DataFrame, states: DataFrame) -> DataFrame:
    """Collect each ticker's ``changed`` bars and join its state.

    ``within_reach`` is true if the ticker has no snapshot or all its changes are later than the snapshot.
    """
    agg_columns = to_aliased_columns(
        changed=f"sort_array(collect_list(struct({', '.join(_BAR_COLUMNS)})))"
    )
    changes = nullify_non_finite_bars(changed_bars).groupBy("ticker").agg(*agg_columns)
    joined = lookup_join(
        changes, states.select("ticker", "settled", "recent"), ["ticker"]
    )
    return with_sql_columns(
        joined,
        within_reach="settled IS NULL OR changed[0].bar_date > settled.last_date",
    )


def build_incremental_replay_input(changes: DataFrame) -> DataFrame:
    """Upsert the changed bars into the recent bars, given the output of :func:`with_states`.

    Returns one row per bar after the snapshot. Each ticker's first row holds the snapshot in ``settled``.
    """
    unchanged_expr = "filter(coalesce(recent, array()), bar -> NOT array_contains(changed.bar_date, bar.bar_date))"
    bars = by_ticker(changes).selectExpr(
        "*", f"posexplode(sort_array(changed || {unchanged_expr})) AS (place, bar)"
    )
    return bars.selectExpr("ticker", "bar.*", "IF(place = 0, settled, NULL) AS settled")


def build_full_replay_input(bars: DataFrame) -> DataFrame:
    """Return full histories in the format of :func:`build_incremental_replay_input`, with a null snapshot."""
    return with_sql_columns(
        nullify_non_finite_bars(by_ticker(bars)),
        settled=f"CAST(NULL AS {INDICATOR_STATES.columns['settled']})",
    )


def replay(bars: DataFrame, recent_bars: int = RECENT_BARS) -> DataFrame:
    """Compute each ticker's updated state and the features of its latest bar.

    Recursive indicators process every bar. Rolling indicators use only the recent bars, which cover all windows
    of the latest bar.
    """
    if recent_bars < LONGEST_WINDOW:
        raise ValueError(
            f"a state must keep the {LONGEST_WINDOW} bars of the longest window"
        )
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(INDICATOR_STATES.ddl)
            if field.name not in _ROLLING_INDICATORS
        ]
    )
    replay_ticker = partial(_replay_ticker, recent_bars, to_arrow_schema(schema))
    states = by_ticker(
        bars.groupBy("ticker").applyInArrow(
            lambda ticker_bars: replay_ticker(ticker_bars), schema
        )
    )
    exploded = states.selectExpr(
        "ticker", "struct(*) AS state", "posexplode(recent) AS (place, bar)"
    )
    bars_with_state = exploded.selectExpr(
        "ticker", "bar.*", "IF(place = size(state.recent) - 1, state, NULL) AS state"
    )
    latest_bars = with_indicators(
        bars_with_state, _ROLLING_INDICATORS, keep=["state"]
    ).where("state IS NOT NULL")
    return latest_bars.select("state.*", *_ROLLING_INDICATORS).select(
        *INDICATOR_STATES.columns
    )


def _replay_ticker(recent_bars: int, schema: pa.Schema, bars: pa.Table) -> pa.Table:
    bars = bars.sort_by("bar_date")
    trackers = create_indicators(_REPLAYED_INDICATORS)

    def advance_trackers(batch: pa.Table) -> dict[str, float | None]:
        values = {name: to_vector(batch, name) for name in BAR_VALUE_COLUMNS}
        with np.errstate(all="ignore"):
            last_values = {
                name: output[-1]
                for tracker in trackers
                for name, output in tracker.advance(values).items()
            }
        return {
            name: value if np.isfinite(value) else None
            for name, value in last_values.items()
        }

    snapshot = bars["settled"][0].as_py()
    n_to_settle = max(bars.num_rows - recent_bars, 0)
    n_settled = snapshot["n_bars"] if snapshot else 0
    if snapshot:
        saved_state = iter(snapshot["trackers"])
        for tracker in trackers:
            tracker.restore(saved_state)
    if n_to_settle:
        advance_trackers(bars[:n_to_settle])
        snapshot = {
            "n_bars": n_settled + n_to_settle,
            "last_date": bars["bar_date"][n_to_settle - 1].as_py(),
            "trackers": [value for tracker in trackers for value in tracker.state()],
        }
    latest_bar = bars[-1:].to_pylist()[0] | advance_trackers(bars[n_to_settle:])
    state_fields = {
        "n_bars": n_settled + bars.num_rows,
        "last_date": latest_bar["bar_date"],
        "settled": snapshot,
    }
    return pa.Table.from_pylist(
        [
            latest_bar
            | state_fields
            | {"recent": bars[n_to_settle:].select(_BAR_COLUMNS).to_pylist()}
        ],
        schema,
    )
