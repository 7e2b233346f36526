"""Build training data from aligned time steps: chronological split, min-max scaling and sample generation.

A sample is a sliding window over the steps of a train or test set, so each step is scaled and stored once rather
than once for each of the 30 samples that overlap it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from closecast.columns import FEATURE_COLUMNS, LOT, TARGET_COLUMN
from closecast.functions.arrays import to_vector, rebatch_by_key
from closecast.functions.numeric import finite_or_null, min_max_scale, span
from closecast.functions.sql import (
    array_of,
    count_true,
    with_sql_columns,
    to_aliased_columns,
    string_literal_array,
)
from closecast.operators.lots import repartition_by_lot, map_lots
from closecast.operators.series import Series, build_sequences
from closecast.operators.skew import fan_out_join
from closecast.settings import Settings
from closecast.sources.buckets import get_lot_partition_count

MEMBER_KEY = ("basket_id", "ticker")

# Partition by basket member and set so that samples never cross the train/test boundary.
SET_STEPS = Series(("basket_id", "set_name", "ticker"), "step_no")

_STEP_COLUMNS = (LOT, *MEMBER_KEY, "ticker_idx", "step_no", "bar_date", "set_name")
_TARGET_SCALE_COLUMNS = ("target_price", "target_low", "target_span", "last_close")
_RANGE_COLUMNS = ("range_mins", "range_maxs")


@dataclass(frozen=True)
class Split:
    """Chronological split: train on the first ``train_share`` of a basket's steps and test on the rest.

    A sample has ``sequence_length`` steps as inputs and the targets of the next ``horizon`` steps as labels.
    """

    train_share: float
    sequence_length: int
    horizon: int = 1

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError("horizon must be positive")

    @classmethod
    def of(cls, settings: Settings, horizon: int = 1) -> Split:
        return cls(settings.train_share, settings.sequence_length, horizon)

    @property
    def sample_steps(self) -> int:
        return self.sequence_length + self.horizon

    @property
    def train_steps(self) -> str:
        """SQL expression for the number of training steps, computed from ``n_steps`` in fixed-point arithmetic."""
        return f"(n_steps * {round(self.train_share * 10**9)}L DIV {10**9})"

    @property
    def is_trainable(self) -> str:
        return f"{self.train_steps} >= {self.sample_steps}"

    @property
    def is_input(self) -> str:
        """SQL predicate for steps that are inputs to a training sample. Requires ``train_steps``."""
        return f"step_no < train_steps - {self.horizon}"

    @property
    def is_label(self) -> str:
        """SQL predicate for steps whose target is the first label of a training sample. Requires ``train_steps``."""
        return (
            f"step_no BETWEEN {self.sequence_length} AND train_steps - {self.horizon}"
        )


def compute_dataset_shapes(steps: DataFrame) -> DataFrame:
    """Return the ticker and step counts for each basket in a dataset."""
    return (
        steps.filter("step_no = 0")
        .groupBy("basket_id")
        .agg(*to_aliased_columns(n_tickers="count(*)", n_steps="max(n_steps)"))
    )


def compute_split_sizes(
    basket_ids: DataFrame, shapes: DataFrame, split: Split
) -> DataFrame:
    """Return train and test step and sample counts for every basket, including those missing from ``shapes``."""
    sizes = with_sql_columns(
        basket_ids.join(shapes, "basket_id", "left"),
        n_tickers="coalesce(n_tickers, 0)",
        n_steps="bigint(coalesce(n_steps, 0))",
    )
    return with_sql_columns(
        with_sql_columns(
            sizes,
            train_steps=split.train_steps,
            test_steps=f"n_steps - {split.train_steps}",
        ),
        train_samples=f"greatest(train_steps - {split.sample_steps - 1}, 0)",
        test_samples=f"greatest(test_steps - {split.sample_steps - 1}, 0)",
        trainable=split.is_trainable,
    )


def build_split_report(
    basket_ids: DataFrame, scheduled_members: DataFrame, split: Split
) -> DataFrame:
    """Report each basket's split sizes and boundary dates without building its dataset."""
    shapes = with_sql_columns(
        scheduled_members.filter("ticker_idx = 0"), n_steps="size(calendar)"
    )
    return compute_split_sizes(basket_ids, shapes, split).selectExpr(
        "basket_id",
        "n_tickers",
        "n_steps",
        "train_steps",
        "test_steps",
        "get(calendar, int(train_steps) - 1) AS last_train_date",
        "get(calendar, int(train_steps)) AS first_test_date",
        "train_samples",
        "test_samples",
        "trainable",
    )


def fit_scalers(
    steps: DataFrame, split: Split, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Fit min-max ranges on the training samples, returning one row per member of each trainable basket."""
    input_exprs = [f"IF({split.is_input}, {name}, NULL)" for name in features]
    label_expr = f"IF({split.is_label}, {TARGET_COLUMN}, NULL)"
    return (
        with_sql_columns(
            steps.filter(split.is_trainable), train_steps=split.train_steps
        )
        .filter("step_no < train_steps")
        .groupBy(*MEMBER_KEY, "ticker_idx")
        .agg(
            *to_aliased_columns(
                n_features=str(len(features)),
                feature_mins=array_of(f"min({expr})" for expr in input_exprs),
                feature_maxs=array_of(f"max({expr})" for expr in input_exprs),
                target_min=f"min({label_expr})",
                target_max=f"max({label_expr})",
            )
        )
    )


def explode_scaler_ranges(
    scalers: DataFrame, key_columns: Sequence[str] = MEMBER_KEY
) -> DataFrame:
    """Explode scalers into one row per member and feature, including the target."""
    ranges_expr = f"""inline(arrays_zip(
        {string_literal_array([*FEATURE_COLUMNS, TARGET_COLUMN])},
        array_append(feature_mins, target_min),
        array_append(feature_maxs, target_max))) AS (feature, data_min, data_max)"""
    return scalers.selectExpr(*key_columns, ranges_expr)


def with_close_conversion(scalers: DataFrame) -> DataFrame:
    """Add ``close_factor`` and ``close_offset``, which convert a member's scaled close to its label scale."""
    close_min, close_max = (
        f"{column}[{FEATURE_COLUMNS.index('close_price')}]"
        for column in ("feature_mins", "feature_maxs")
    )
    return with_sql_columns(
        scalers,
        close_factor=f"{span(close_min, close_max)} / {span('target_min', 'target_max')}",
        close_offset=min_max_scale(close_min, "target_min", "target_max"),
    )


def scale_steps(
    steps: DataFrame, split: Split, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Scale trainable baskets' steps and assign them to train or test. Input bucketed by lot is not shuffled.

    Test sets too short for a single sample are dropped. To spare models a join with the scalers, each step also
    includes the unscaled ``target_price``, its ``target_low`` and ``target_span``, the close on that scale as
    ``last_close``, and a ``varied`` bitmask whose bit ``n`` is set if feature ``n`` was non-constant in training.
    Each member's first step stores the fitted ranges for :func:`extract_scalers`.
    """
    eligible_steps = with_sql_columns(
        steps.filter(split.is_trainable), train_steps=split.train_steps
    ).filter(f"step_no < train_steps OR n_steps - train_steps >= {split.sample_steps}")
    flagged_steps = with_sql_columns(
        repartition_by_lot(eligible_steps),
        is_input=split.is_input,
        is_label=split.is_label,
        set_name="IF(step_no < train_steps, 'train', 'test')",
    ).select(*_STEP_COLUMNS, "is_input", "is_label", *features, TARGET_COLUMN)
    values_ddl = ", ".join(
        f"{name} double" for name in (*features, TARGET_COLUMN, *_TARGET_SCALE_COLUMNS)
    )
    ranges_ddl = ", ".join(f"{name} array<double>" for name in _RANGE_COLUMNS)
    fields = [
        *flagged_steps.select(*_STEP_COLUMNS).schema,
        *StructType.fromDDL(f"{values_ddl}, varied bigint, {ranges_ddl}"),
    ]
    return map_lots(
        flagged_steps,
        ["ticker_idx"],
        lambda batches: _scale_members(batches, features),
        StructType(fields),
    )


def extract_scalers(scaled_steps: DataFrame) -> DataFrame:
    """Extract :func:`fit_scalers` rows from stored :func:`scale_steps` output without reading its feature columns."""
    return scaled_steps.filter("set_name = 'train' AND step_no = 0").select(
        *MEMBER_KEY,
        "ticker_idx",
        *to_aliased_columns(
            n_features="size(range_mins) - 1",
            feature_mins="slice(range_mins, 1, size(range_mins) - 1)",
            feature_maxs="slice(range_maxs, 1, size(range_maxs) - 1)",
            target_min="element_at(range_mins, -1)",
            target_max="element_at(range_maxs, -1)",
        ),
    )


def _scale_members(
    batches: Iterable[pa.RecordBatch], features: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Min-max scale steps sorted by member in a single pass, at half the cost of 72 window aggregates."""
    for batch, member_slices in rebatch_by_key(batches, MEMBER_KEY):
        starts = [member.start for member in member_slices]
        lengths = [member.stop - member.start for member in member_slices]
        is_input = to_vector(batch, "is_input")
        is_label = to_vector(batch, "is_label")
        columns, ranges, varied_mask = {}, [], np.zeros(len(member_slices), np.int64)
        for position, name in enumerate([*features, TARGET_COLUMN]):
            values = to_vector(batch, name)
            train_values = np.where(
                is_label if name == TARGET_COLUMN else is_input, values, np.nan
            )
            mins = np.fmin.reduceat(train_values, starts)
            maxs = np.fmax.reduceat(train_values, starts)
            data_min = np.repeat(mins, lengths)
            data_range = np.repeat(np.where(mins < maxs, maxs - mins, 1), lengths)
            columns[name] = (values - data_min) / data_range
            ranges.append((mins, maxs))
            varied_mask |= (mins < maxs) << position
        # The target is processed last, so the loop variables still hold its values and scaling parameters.
        columns |= zip(
            _TARGET_SCALE_COLUMNS,
            (
                values,
                data_min,
                data_range,
                (to_vector(batch, "close_price") - data_min) / data_range,
            ),
        )
        passthrough = {name: batch[name] for name in _STEP_COLUMNS}
        offsets = np.append(0, np.cumsum(to_vector(batch, "step_no") == 0)) * len(
            ranges
        )
        range_arrays = (
            pa.ListArray.from_arrays(offsets, np.column_stack(bounds).ravel())
            for bounds in zip(*ranges)
        )
        yield pa.record_batch(
            passthrough
            | columns
            | {"varied": np.repeat(varied_mask, lengths)}
            | dict(zip(_RANGE_COLUMNS, range_arrays))
        )


def _get_set_series(scaled_steps: DataFrame) -> Series:
    """Return the series spec, adding the lot to the partition key of bucketed input so windows avoid a shuffle."""
    return (
        Series((LOT, *SET_STEPS.key), SET_STEPS.order)
        if get_lot_partition_count(scaled_steps)
        else SET_STEPS
    )


def build_samples(
    scaled_steps: DataFrame, sequence_length: int, horizon: int = 1, **inputs: str
) -> DataFrame:
    """Build sliding-window samples with ``label_scaled``, ``label_price`` and an array for each of ``inputs``.

    The label is the target of the step after the input window, i.e. the close two steps after the last input. If
    ``horizon`` is greater than 1, the label is an array of ``horizon`` targets.
    """
    labels = {"label_scaled": TARGET_COLUMN, "label_price": "target_price"}
    return build_sequences(
        scaled_steps,
        _get_set_series(scaled_steps),
        sequence_length,
        inputs,
        labels,
        horizon,
    )


def build_sample_tensors(
    scaled_steps: DataFrame, sequence_length: int, horizon: int = 1
) -> DataFrame:
    """Build samples whose ``inputs`` column is a nested array of scaled values with shape (steps, features)."""
    feature_vectors = with_sql_columns(
        scaled_steps, step=array_of(FEATURE_COLUMNS)
    ).drop(*FEATURE_COLUMNS)
    return build_samples(
        feature_vectors, sequence_length, horizon, inputs="step"
    ).select(
        "basket_id",
        "set_name",
        "sample_no",
        "ticker",
        "ticker_idx",
        "inputs",
        "label_scaled",
    )


def summarize_samples(
    scaled_steps: DataFrame, sequence_length: int, horizon: int = 1
) -> DataFrame:
    """Return one summary row per sample with its date range, input mean, last close and label."""
    step_means = with_sql_columns(
        scaled_steps,
        step_mean=f"({' + '.join(FEATURE_COLUMNS)}) / {len(FEATURE_COLUMNS)}",
    )
    window_means = with_sql_columns(
        step_means,
        x_mean=f"avg(step_mean) {_get_set_series(scaled_steps).last(sequence_length)}",
    )
    return build_samples(window_means, sequence_length, horizon).selectExpr(
        "basket_id",
        "set_name",
        "sample_no",
        "ticker",
        "first_date",
        "last_date",
        "x_mean",
        "close_price AS last_close_scaled",
        "label_price",
        "label_scaled",
    )


def apply_scaler_ranges(
    df: DataFrame, scaler_ranges: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Scale ``columns`` with each dataset's saved scaler for the row's ticker, and count out-of-range values."""
    bound_exprs = {
        f"{name}_{bound}": f"max(IF(feature = '{name}', {finite_or_null(f'data_{bound}')}, NULL))"
        for name in columns
        for bound in ("min", "max")
    }
    scalers = scaler_ranges.groupBy("dataset_run_id", "ticker").agg(
        *to_aliased_columns(**bound_exprs)
    )
    scaled_exprs = {
        name: finite_or_null(min_max_scale(name, f"{name}_min", f"{name}_max"))
        for name in columns
    }
    out_of_range = (
        f"{scaled_exprs[name]} IS NOT NULL AND ({name} < {name}_min OR {name} > {name}_max)"
        for name in columns
    )
    joined = fan_out_join(df, scalers, spread_by="dataset_run_id")
    return with_sql_columns(
        joined, **scaled_exprs, n_outside=count_true(out_of_range)
    ).select("dataset_run_id", *df.columns, "n_outside")
