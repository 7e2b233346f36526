"""Batch inference with stored models over scaled steps, distributing large baskets across many tasks.

1. Each model's tensor shapes are validated, and Spark slices the tensors into blocks of tickers.
2. Each block is cogrouped with the steps of its tickers and encodes them.
3. The encodings are regrouped by time range and combined into forecasts.

A stage 2 task holds the time series and weights of one lot. A stage 3 task holds the encodings for a few
windows of one basket, plus the tensors applied after encoding. No Python task ever loads a whole model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from closecast.columns import LOT
from closecast.functions.architectures import ARCHITECTURES, ModelDimensions
from closecast.functions.arrays import (
    to_finite_array,
    serialize_arrays,
    to_3d_array,
    to_vector,
    deserialize_arrays,
)
from closecast.functions.layers import Tensors
from closecast.functions.sql import (
    array_of,
    with_sql_columns,
    literal,
    to_aliased_columns,
)
from closecast.operators import lots
from closecast.operators.series import Series
from closecast.runtime import get_task_count
from closecast.sources.buckets import get_lot_partition_count

TICKERS_PER_BLOCK = 16

# The number of (ticker, window) pairs combined per tile, and the minimum number of attention query tickers per tile.
CELLS_PER_TILE = 8192
ATTENTION_TICKERS_PER_TILE = 2048

# Each shard of query tickers needs a copy of all encodings, so a basket is only sharded until it has this many
# tiles per task. This keeps the shuffle volume linear in the basket size.
_TILES_PER_TASK = 8

# One member's steps, for window expressions in the ``notes`` of :func:`score`. These need no extra shuffle.
MEMBER_STEPS = Series((LOT, "ticker_idx"), "step_no")

_TENSOR_SPLIT_SCHEMA = pa.schema(
    {
        "basket_id": pa.int64(),
        "model_run_id": pa.string(),
        "model_type": pa.string(),
        "n_tickers": pa.int32(),
        "is_finite": pa.bool_(),
        "tensor_name": pa.string(),
        "encodes": pa.bool_(),
        "axis": pa.int32(),
        "n_lines": pa.int32(),
    }
)
_TILE_SCHEMA = pa.schema(
    {
        "basket_id": pa.int64(),
        "first_step": pa.int32(),
        "first_ticker": pa.int32(),
        "end_ticker": pa.int32(),
        "block": pa.int32(),
        "model_type": pa.string(),
        "encoded": pa.binary(),
        "shared": pa.binary(),
    }
)
_SCORE_SCHEMA = pa.schema(
    {
        "basket_id": pa.int64(),
        "ticker_idx": pa.int32(),
        "step_no": pa.int32(),
        "predicted_scaled": pa.float64(),
        "notes": pa.list_(pa.float64()),
    }
)


def _plan_tensor_splits(tensor_metadata: pa.Table, length: int) -> pa.Table:
    """Return the tensors a model uses and how to split them. Each has ``n_lines`` rows, divided evenly among tickers."""
    rows = tensor_metadata.to_pylist()
    model = rows[0]
    stored_shapes = {
        row["tensor_name"]: tuple(row["dims"])
        for row in rows
        if all(extent and extent > 0 for extent in row["dims"])
        and math.prod(row["dims"]) == row["n_values"]
    }
    architecture = ARCHITECTURES[model["model_type"]]
    model_dims = architecture.measured(
        stored_shapes, ModelDimensions(model["n_tickers"], model["n_features"], length)
    )
    if model_dims is None:
        return _TENSOR_SPLIT_SCHEMA.empty_table()
    shapes = architecture.shapes(model_dims)
    axes = architecture.ticker_axes(model_dims)
    model["is_finite"] = all(
        row["is_finite"] for row in rows if row["tensor_name"] in shapes
    )
    splits = []
    for name, shape in shapes.items():
        axis = axes.get(name)
        n_lines = math.prod(shape[: axis or 0])
        splits.append(
            model
            | {
                "tensor_name": name,
                "encodes": name in axes,
                "axis": axis,
                "n_lines": n_lines,
            }
        )
    return pa.Table.from_pylist(splits, _TENSOR_SPLIT_SCHEMA)


def _split_tensors_into_blocks(
    models: DataFrame, weights: DataFrame, length: int, block_size: int
) -> DataFrame:
    """Return one row per block and tensor of each valid model. Block 0 also gets the tensors that ``combine`` needs."""
    supported_models = models.where(
        f"model_type IN ({', '.join(map(literal, ARCHITECTURES))})"
    )
    tensor_stats = to_aliased_columns(
        n_values="size(weights)",
        is_finite="forall(weights, value -> abs(value) < float('inf')) IS TRUE",
    )
    splits = (
        supported_models.select(
            "basket_id", "model_run_id", "model_type", "n_tickers", "n_features"
        )
        .join(
            weights.select("model_run_id", "tensor_name", "dims", *tensor_stats),
            "model_run_id",
        )
        .groupBy("basket_id")
        .applyInArrow(
            lambda tensor_metadata: _plan_tensor_splits(tensor_metadata, length),
            from_arrow_schema(_TENSOR_SPLIT_SCHEMA),
        )
    )
    ticker_width = "int(size(weights) DIV n_lines DIV n_tickers)"
    slice_start = f"(line * n_tickers + block * {block_size}) * {ticker_width} + 1"
    slice_length = (
        f"least({block_size}, n_tickers - block * {block_size}) * {ticker_width}"
    )
    block_weights = f"flatten(transform(sequence(0, n_lines - 1), line -> slice(weights, {slice_start}, {slice_length})))"
    block_ids = f"sequence(0, IF(encodes, int((n_tickers - 1) DIV {block_size}), 0))"
    explode_expr = f"posexplode(transform({block_ids}, block -> IF(axis IS NULL, weights, {block_weights}))) AS (block, weights)"
    return splits.join(weights, ["model_run_id", "tensor_name"]).selectExpr(
        *_TENSOR_SPLIT_SCHEMA.names, "dims", explode_expr
    )


def _read_tensors(tensor_slices: pa.Table, encodes: bool) -> Tensors:
    """Read a block's tensors for the encode or combine stage. If any model weight is non-finite, all values are NaN."""
    tensors = {}
    for metadata, weights in zip(
        tensor_slices.drop_columns("weights").to_pylist(), tensor_slices["weights"]
    ):
        if metadata["encodes"] == encodes:
            dims = [
                -1 if axis == metadata["axis"] else extent
                for axis, extent in enumerate(metadata["dims"])
            ]
            values = (
                weights.values.to_numpy(zero_copy_only=False)
                .astype(float)
                .reshape(dims)
            )
            tensors[metadata["tensor_name"]] = (
                values if metadata["is_finite"] else np.full_like(values, np.nan)
            )
    return tensors


def _encode_tiles(
    steps: pa.Table,
    tensor_slices: pa.Table,
    length: int,
    tile_cells: int,
    min_tile_tickers: int,
    n_tasks: int,
) -> pa.Table:
    if not steps.num_rows or not tensor_slices.num_rows:
        return _TILE_SCHEMA.empty_table()
    block = tensor_slices.select(["basket_id", "block", "model_type", "n_tickers"])[
        :1
    ].to_pylist()[0]
    architecture = ARCHITECTURES[block["model_type"]]
    n_tickers = block["n_tickers"]
    inputs = to_3d_array(steps, "inputs")
    n_windows = inputs.shape[1] - length + 1
    if n_windows < 1:
        return _TILE_SCHEMA.empty_table()
    with np.errstate(all="ignore"):
        encoded = architecture.encode(
            _read_tensors(tensor_slices, True),
            np.where(np.isinf(inputs), np.nan, inputs),
            length,
        )
    block["shared"] = serialize_arrays(_read_tensors(tensor_slices, False))
    notes = to_3d_array(steps, "notes")[:, length - 1 :]
    tickers = np.unique(to_vector(steps, "ticker_idx"))
    first_window_end = int(to_vector(steps, "step_no").min()) + length - 1

    # Tiles of per-step encodings overlap. Each is at least as long as the overlap, so no row is shuffled more than twice.
    overlap = len(encoded) - n_windows
    tile_windows = max(tile_cells // n_tickers, overlap, 1)
    n_shards = (
        math.ceil(_TILES_PER_TASK * n_tasks * tile_windows / n_windows)
        if architecture.is_quadratic
        else 1
    )
    tile_tickers = max(min_tile_tickers, math.ceil(n_tickers / n_shards))
    tiles = []
    for window in range(0, n_windows, tile_windows):
        tile_encodings = encoded[window : window + tile_windows + overlap]
        for first_ticker in range(0, n_tickers, tile_tickers):
            tile_notes = notes[
                (first_ticker <= tickers) & (tickers < first_ticker + tile_tickers),
                window : window + tile_windows,
            ]
            bounds = {
                "first_step": first_window_end + window,
                "first_ticker": first_ticker,
                "end_ticker": first_ticker + tile_tickers,
            }
            tiles.append(
                block
                | bounds
                | {
                    "encoded": serialize_arrays(
                        {"lines": tile_encodings, "notes": tile_notes}
                    )
                }
            )
    return pa.Table.from_pylist(tiles, _TILE_SCHEMA)


def _combine_tiles(tile_blocks: pa.Table, length: int) -> pa.Table:
    blocks = tile_blocks.sort_by("block").to_pylist()
    tile = blocks[0]
    encoded = [deserialize_arrays(block["encoded"]) for block in blocks]
    architecture = ARCHITECTURES[tile["model_type"]]
    ticker_slice = slice(tile["first_ticker"], tile["end_ticker"])
    with np.errstate(all="ignore"):
        forecasts = architecture.combine(
            deserialize_arrays(tile["shared"]),
            [arrays["lines"] for arrays in encoded],
            ticker_slice,
            length,
        )
    notes = np.concatenate([arrays["notes"] for arrays in encoded]).swapaxes(0, 1)
    window_offsets, ticker_offsets = np.indices(forecasts.shape).reshape(2, -1)
    columns = {
        "basket_id": np.full(forecasts.size, tile["basket_id"]),
        "ticker_idx": ticker_offsets + tile["first_ticker"],
        "step_no": window_offsets + tile["first_step"],
        "predicted_scaled": to_finite_array(forecasts.ravel()),
        "notes": pa.ListArray.from_arrays(
            np.arange(forecasts.size + 1) * notes.shape[2],
            to_finite_array(notes.ravel()),
        ),
    }
    return pa.table(columns, _SCORE_SCHEMA)


def score(
    models: DataFrame,
    weights: DataFrame,
    steps: DataFrame,
    length: int,
    notes: Sequence[str] = (),
    block_size: int = TICKERS_PER_BLOCK,
    tile_cells: int = CELLS_PER_TILE,
    tile_tickers: int = ATTENTION_TICKERS_PER_TILE,
    to_steps: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Compute forecasts for every window of ``length`` consecutive steps in each basket.

    ``models`` has one row per basket with ``model_run_id``, ``model_type``, ``n_tickers`` and ``n_features``.
    ``steps`` has the scaled ``inputs`` for every ``ticker_idx`` and ``step_no``. The result has ``predicted_scaled``
    per ticker and window, keyed by the window's last step. A model with an unknown type, a missing tensor or an
    invalid tensor shape produces no rows. A null input or weight makes the forecasts that depend on it null.

    ``notes`` are numeric SQL expressions over ``steps``, such as a future close. Their values at each window's last
    step are passed through to the output as a list, which avoids a join. ``block_size``, ``tile_cells`` and
    ``tile_tickers`` only affect how the work is partitioned, never the result.

    Steps already partitioned by lot are not shuffled: each block then covers adjacent members, and its tensors are
    sent to their partition. If ``to_steps`` is given, ``steps`` can hold any per-member rows, and the function
    converts each block's rows to steps with ``inputs`` and ``notes``.
    """
    n_tasks = get_task_count(steps.sparkSession)
    n_lot_partitions = get_lot_partition_count(steps)
    tile_key = _TILE_SCHEMA.names[:3]
    block_size = (
        math.gcd(block_size, lots.MEMBERS_PER_GROUP) if n_lot_partitions else block_size
    )

    def encode_lot(lot_steps: pa.Table, lot_tensors: pa.Table) -> pa.Table:
        if not lot_steps.num_rows or not lot_tensors.num_rows:
            return _TILE_SCHEMA.empty_table()
        tiles = []
        for block in np.unique(to_vector(lot_steps, "block")):
            block_steps, block_tensors = (
                table.filter(to_vector(table, "block") == block)
                for table in (lot_steps, lot_tensors)
            )
            block_steps = to_steps(block_steps) if to_steps else block_steps
            tiles.append(
                _encode_tiles(
                    block_steps,
                    block_tensors,
                    length,
                    tile_cells,
                    tile_tickers,
                    n_tasks,
                )
            )
        return pa.concat_tables(tiles)

    tensors = _split_tensors_into_blocks(models, weights, length, block_size)
    blocked_steps = with_sql_columns(steps, block=f"int(ticker_idx DIV {block_size})")
    if n_lot_partitions:
        tensors = lots.assign_lots(
            with_sql_columns(tensors, ticker_idx=f"block * {block_size}"),
            n_lot_partitions,
        )
        blocked_steps = lots.repartition_by_lot(blocked_steps)
    else:
        lot_column = {LOT: "concat_ws('/', block, basket_id)"}
        tensors, blocked_steps = (
            with_sql_columns(df, **lot_column).repartition(n_tasks, LOT)
            for df in (tensors, blocked_steps)
        )
    columns = (
        *MEMBER_STEPS.key,
        "block",
        "step_no",
        "inputs",
        f"{array_of(notes)}::array<double> AS notes",
    )
    encoder_input = blocked_steps if to_steps else blocked_steps.selectExpr(*columns)
    tiles = (
        encoder_input.groupBy(LOT)
        .cogroup(tensors.groupBy(LOT))
        .applyInArrow(encode_lot, from_arrow_schema(_TILE_SCHEMA))
    )
    by_tile = tiles.repartition(n_tasks, *tile_key).groupBy(*tile_key)
    return by_tile.applyInArrow(
        lambda tile_blocks: _combine_tiles(tile_blocks, length),
        from_arrow_schema(_SCORE_SCHEMA),
    )
