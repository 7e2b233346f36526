"""Backtesting of live models over full price histories.

Only bars are shuffled. The task that processes a lot computes, aligns and scales its features and encodes them for
the model, so features are never persisted or shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closecast.columns import BAR_VALUE_COLUMNS, FEATURE_COLUMNS, INDICATOR_COLUMNS, LOT
from closecast.functions.architectures import CLOSE_INDEX
from closecast.functions.arrays import to_vector
from closecast.functions.sql import with_sql_columns, to_aliased_columns
from closecast.operators import baskets, lots, scoring
from closecast.operators.dataset import MEMBER_COLUMNS
from closecast.operators.indicators import build_indicator_stages
from closecast.operators.series import Series, nullify_non_finite_bars, position_exprs
from closecast.operators.skew import FanOutJoin, broadcast_if_small
from closecast.runtime import compute_task_count

_MEMBER_BARS = Series((LOT, "ticker_idx"), "bar_date")


def _prepare_member_bars(
    ready_models: DataFrame, members: DataFrame, bars: DataFrame
) -> DataFrame:
    """Assign each member's bars to lots and add the ``days`` they cover. Only its first bar has ``scalers`` set."""
    (n_steps,) = ready_models.selectExpr("sum(n_tickers * n_steps)").first()
    n_tasks = compute_task_count(bars.sparkSession, n_steps or 0, lots.STEPS_PER_TASK)
    keys = members.select(*MEMBER_COLUMNS)
    member_bars = lots.assign_lots(
        FanOutJoin(keys).join(
            nullify_non_finite_bars(bars), broadcast_if_small(keys), sizes_known=True
        ),
        n_tasks,
    )
    calendar_columns = ("calendar", "steps_before")
    first_member_exprs = {
        name: f"IF(ticker_idx % {lots.MEMBERS_PER_GROUP} = 0, {name}, NULL)"
        for name in calendar_columns
    }
    member_calendars = lots.assign_lots(
        with_sql_columns(
            baskets.attach_calendars(members, ready_models), **first_member_exprs
        ),
        n_tasks,
    )
    lot_metadata = member_calendars.groupBy(LOT).agg(
        *to_aliased_columns(
            **{name: f"first({name}, true)" for name in calendar_columns}
        ),
        *to_aliased_columns(
            scalers="map_from_entries(collect_list(struct(ticker_idx, scalers)))"
        ),
    )
    enriched_bars = with_sql_columns(member_bars, **position_exprs(_MEMBER_BARS)).join(
        lot_metadata.hint("shuffle_hash"), LOT
    )
    return baskets.with_covered_days(
        with_sql_columns(
            enriched_bars, scalers="IF(bar_no = 0, scalers[ticker_idx], NULL)"
        )
    )


def _to_list_array(tensor: np.ndarray) -> pa.Array:
    n_members, n_steps, width = tensor.shape
    return pa.ListArray.from_arrays(
        np.arange(n_members * n_steps + 1) * width, tensor.ravel()
    )


def _build_scaled_steps(features: pa.Table) -> pa.Table:
    """Build scaled, calendar-aligned model inputs from the sorted, filled features of a subset of a basket's members.

    Features that are entirely missing are set to 0 before scaling.
    """
    members = np.unique(to_vector(features, "ticker_idx"))
    days = (
        pc.list_flatten(features["days"])
        .cast(pa.int32())
        .to_numpy()
        .reshape(len(members), -1)
    )
    bar_features = np.nan_to_num(
        np.column_stack([to_vector(features, name) for name in FEATURE_COLUMNS])
    )
    values = bar_features.repeat(
        pc.list_value_length(features["days"]).to_numpy(), axis=0
    ).reshape(*days.shape, -1)
    scalers = pa.Table.from_struct_array(
        pc.list_flatten(features["scalers"].combine_chunks())
    )
    shape = len(members), 1, scalers.num_rows // len(members)
    position, low, span = (
        to_vector(scalers, name).reshape(shape) for name in ("position", "low", "span")
    )
    with np.errstate(all="ignore"):
        inputs = (np.take_along_axis(values, position, axis=2) - low) / span
    # Models are trained to forecast the filled close two steps after their last input.
    target_closes = np.full(days.shape, np.nan)
    target_closes[:, :-2] = values[:, 2:, CLOSE_INDEX]
    member_no, step_no = np.indices(days.shape).reshape(2, -1)
    list_columns = {
        "inputs": _to_list_array(inputs),
        "notes": _to_list_array(np.dstack([days, target_closes])),
    }
    return pa.table(
        {"ticker_idx": members[member_no], "step_no": step_no} | list_columns
    )


def score_histories(
    ready_models: DataFrame,
    members: DataFrame,
    weights: DataFrame,
    bars: DataFrame,
    length: int,
) -> DataFrame:
    """Run ``scoring.score`` on every window of daily bars, adding its ``last_date`` and subsequent ``actual_price``.

    ``ready_models`` must have passed ``model_inputs.check_readiness``. ``members`` holds their tickers and scalers.
    """
    passthrough_columns = (
        *_MEMBER_BARS.key,
        "basket_id",
        "days",
        "scalers",
        *BAR_VALUE_COLUMNS,
    )
    input_df, scan, _ = build_indicator_stages(
        _prepare_member_bars(ready_models, members, bars),
        INDICATOR_COLUMNS,
        passthrough_columns,
        _MEMBER_BARS,
        fill=True,
    )

    def to_steps(block: pa.Table) -> pa.Table:
        sorted_block = block.sort_by(
            [("ticker_idx", "ascending"), ("bar_date", "ascending")]
        )
        return _build_scaled_steps(
            pa.Table.from_batches(scan(sorted_block.to_batches()))
        )

    scores = scoring.score(ready_models, weights, input_df, length, to_steps=to_steps)
    return with_sql_columns(
        scores, last_date="date_from_unix_date(int(notes[0]))", actual_price="notes[1]"
    ).drop("notes")
