"""Tests for scalar expressions and executor-side functions."""

import math
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closecast.columns import INDICATOR_COLUMNS
from closecast.functions.arrays import (
    serialize_arrays,
    deserialize_arrays,
    rebatch_by_key,
)
from closecast.functions.numeric import same_direction, min_max_scale, min_max_unscale
from closecast.functions.recurrences import SeededEma, create_indicators
from closecast.functions.sql import literal
from closecast.functions.text import format_price
from closecast.functions.trade_trend import TradeTrendState

cut_points = st.lists(st.integers(1, 259), max_size=12, unique=True).map(
    lambda cuts: [0, *sorted(cuts), 260]
)


def evaluate_expression(spark, expression, **columns):
    table = pa.table(
        {name: pa.array(values, pa.float64()) for name, values in columns.items()}
    )
    return [
        row[0] for row in spark.createDataFrame(table).selectExpr(expression).collect()
    ]


def test_same_direction_treats_zero_as_distinct_direction(spark):
    price_changes = [
        (2, 1),
        (-2, -1),
        (0, 0),
        (0.0, -0.0),
        (1, -1),
        (-1, 1),
        (1, 0),
        (0, -1),
        (None, 1),
        (1, None),
    ]
    predicted, actual = zip(*price_changes)
    assert evaluate_expression(
        spark, same_direction("p", "a"), p=predicted, a=actual
    ) == [1, 1, 1, 1, 0, 0, 0, 0, None, None]


def test_scaling_is_unclipped_and_reversible(spark):
    columns = {"x": [15, 40, 7, 7], "low": [10, 10, 5, None], "high": [20, 20, 5, 9]}
    assert evaluate_expression(spark, min_max_scale("x", "low", "high"), **columns) == [
        0.5,
        3,
        2,
        None,
    ]
    assert evaluate_expression(
        spark,
        min_max_unscale(min_max_scale("x", "low", "high"), "low", "high"),
        **columns,
    ) == [15, 40, 7, None]


def test_format_price_rounds_exact_binary_value(spark):
    near_ties = [thousandths / 1000 for thousandths in range(-3005, 30_000, 10)]
    prices = [
        *near_ties,
        *map(math.nextafter, near_ties, [0] * len(near_ties)),
        0.0,
        5e-324,
        2.0**53 + 2,
        9e18,
    ]
    expected = [
        str(Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_UP)) for price in prices
    ]
    assert evaluate_expression(spark, format_price("price"), price=[*prices, None]) == [
        *expected,
        "N/A",
    ]


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "' OR true --", 0.1, 2.0**-52]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_ema_matches_recurrence_across_blocks():
    values = np.random.default_rng(0).lognormal(3, 2, 5000)
    expected = [values[:14].mean()]
    for value in values[14:]:
        expected.append((11 * expected[-1] + 2 * value) / 13)
    np.testing.assert_allclose(
        SeededEma(2 / 13, seed=14).advance(values)[13:], expected, rtol=1e-12
    )


@settings(deadline=None, max_examples=60)
@given(seed=st.integers(0, 1000), cuts=cut_points)
def test_indicators_resume_from_saved_state_at_any_offset(seed, cuts):
    rng = np.random.default_rng(seed)
    close = 100 + rng.integers(-2, 3, 260).cumsum().astype(float)
    bars = {
        "close_price": close,
        "high_price": close + rng.random(260),
        "low_price": close - rng.random(260),
    }
    bars["volume"] = rng.integers(0, 100, 260).astype(float)
    for values in bars.values():
        values[rng.random(260) < 0.05] = np.nan

    for indicator in create_indicators(INDICATOR_COLUMNS):
        state, batch_results = indicator.state(), []
        for start, stop in pairwise(cuts):
            resumed = type(indicator)()
            resumed.restore(iter(state))
            batch_results.append(
                resumed.advance(
                    {name: values[start:stop] for name, values in bars.items()}
                )
            )
            assert len(resumed.state()) == len(state)
            state = resumed.state()
        for name, expected in indicator.advance(bars).items():
            np.testing.assert_array_equal(
                np.concatenate([result[name] for result in batch_results]),
                expected,
                err_msg=name,
            )


@settings(deadline=None, max_examples=60)
@given(seed=st.integers(0, 1000), cuts=cut_points)
def test_merged_trade_trend_states_match_single_pass(seed, cuts):
    rng = np.random.default_rng(seed)
    prices = rng.integers(95, 100, 260).astype(float)
    quantities = rng.integers(1, 2**50, 260)
    merged = TradeTrendState()
    expected = TradeTrendState.of(prices, quantities)
    for start, stop in pairwise(cuts):
        merged.extend(
            TradeTrendState.from_json(
                TradeTrendState.of(prices[start:stop], quantities[start:stop]).to_json()
            )
        )
    assert vars(merged) == vars(expected) | {
        "level": pytest.approx(expected.level, rel=1e-12)
    }


@given(
    keys=st.lists(st.sampled_from("abc"), max_size=30).map(sorted),
    batch_size=st.integers(1, 9),
)
def test_rebatch_by_key_never_splits_a_key(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.string())}).to_batches(batch_size)
    groups = [
        batch["key"][key_slice].to_pylist()
        for batch, key_slices in rebatch_by_key(batches, ["key"])
        for key_slice in key_slices
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_array_serialization_round_trips():
    arrays = {
        "transposed": np.arange(6, dtype=np.float32).reshape(2, 3).T,
        "single": np.array([np.nan]),
    }
    np.testing.assert_equal(deserialize_arrays(serialize_arrays(arrays)), arrays)
    assert deserialize_arrays(serialize_arrays({})) == {}
