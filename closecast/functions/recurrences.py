"""Stateful indicators that window aggregates cannot express, mostly because they are recursive.

Each indicator keeps a small, fixed-size state and is updated incrementally with the next batch of bars,
either an Arrow batch or a streaming micro-batch. Results do not depend on the batch boundaries.
Missing values are NaN.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Bars = Mapping[str, np.ndarray]

# Wilder's period (shared by RSI, ATR and ADX), the Parabolic SAR acceleration limits, and Lambert's CCI constants.
WILDER_PERIOD = 14
PSAR_STEP = 0.02
PSAR_CAP = 0.2
CCI_PERIOD = 20
CCI_SCALE = 0.015

# Number of values per closed-form EMA block, small enough that the decay factor cannot underflow.
_BLOCK_SIZE = 1024


class _Stateful:
    """Base class that serializes its attributes (scalars, vectors or nested stateful objects) to a flat list."""

    def state(self) -> list[float]:
        values = []
        for value in vars(self).values():
            values += (
                value.state()
                if isinstance(value, _Stateful)
                else np.ravel(value).astype(float).tolist()
            )
        return values

    def restore(self, state: Iterator[float]) -> None:
        for name, value in vars(self).items():
            if isinstance(value, _Stateful):
                value.restore(state)
            elif isinstance(value, np.ndarray):
                setattr(self, name, np.fromiter(state, float, len(value)))
            else:
                setattr(self, name, type(value)(next(state)))


def _accumulate(ufunc: np.ufunc, initial: float, values: np.ndarray) -> np.ndarray:
    return ufunc.accumulate(np.concatenate(([initial], values)))[1:]


class SeededEma(_Stateful):
    """An exponential moving average (EMA) seeded with the simple mean of its first ``seed`` values.

    The average is stored as a running ``total`` times a ``factor``, which is 1 / count while seeding and afterwards
    the cumulative decay since the start of the block. This turns the recurrence into cumulative sums. Blocks are
    aligned to the start of the series, so results are bitwise identical regardless of how the input is batched.
    """

    def __init__(self, alpha: float, seed: int = 1, seen: int = 0, level: float = 0.0):
        self.weight = alpha
        self.seed = seed
        self.seen = seen
        self.total = level
        self.factor = 1.0

    def advance(
        self, values: np.ndarray, shown_from: int = 1, hidden: float = np.nan
    ) -> np.ndarray:
        """Return the EMA after each value, using ``hidden`` as the fill value until ``shown_from`` values are seen."""
        averages = np.empty(len(values))
        n_warmup = max(shown_from - self.seen - 1, 0)
        offset = 0
        while offset < len(values):
            terms, factors = self._next_block(values[offset:])
            totals = _accumulate(np.add, self.total, terms)
            averages[offset : offset + len(terms)] = totals * factors
            self.total, self.factor = totals[-1], factors[-1]
            self.seen += len(terms)
            offset += len(terms)
        averages[:n_warmup] = hidden
        return averages

    def _next_block(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.seen < self.seed:
            block = values[: self.seed - self.seen]
            return block, 1 / np.arange(self.seen + 1, self.seen + len(block) + 1)
        block_offset = (self.seen - self.seed) % _BLOCK_SIZE
        if block_offset == 0:
            self.total, self.factor = self.total * self.factor, 1.0
        block = values[: _BLOCK_SIZE - block_offset]
        decay = _accumulate(
            np.multiply, self.factor, np.full(len(block), 1 - self.weight)
        )
        return self.weight * block / decay, decay


class _Lag(_Stateful):
    """Lags a series by one value, carrying the last value across batches."""

    def __init__(self):
        self.last = np.nan

    def advance(self, values: np.ndarray) -> np.ndarray:
        shifted = np.concatenate(([self.last], values))
        self.last = shifted[-1]
        return shifted[:-1]


def span_to_alpha(span: int) -> float:
    """Return the smoothing factor for an EMA with the given span."""
    return 2 / (span + 1)


def _safe_percent(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return 100 * np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator != 0
    )


def _true_range(
    high: np.ndarray, low: np.ndarray, previous_close: np.ndarray
) -> np.ndarray:
    return np.fmax(
        high - low, np.maximum(abs(high - previous_close), abs(low - previous_close))
    )


def _scatter(values: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    column = np.full(len(valid_mask), np.nan)
    column[valid_mask] = values
    return column


class StatefulIndicator(_Stateful):
    """Base class that computes ``outputs`` from ``inputs``. Bars with a missing input are skipped and produce NaN."""

    inputs: tuple[str, ...] = ("high_price", "low_price", "close_price")
    outputs: tuple[str, ...]

    def advance(self, bars: Bars) -> dict[str, np.ndarray]:
        columns = self._derive(*(bars[name] for name in self.inputs))
        valid_mask = ~np.isnan(columns).any(axis=0)
        if not valid_mask.any():
            return {name: np.full(len(valid_mask), np.nan) for name in self.outputs}
        if valid_mask.all():
            return dict(zip(self.outputs, self._update(*columns)))
        results = self._update(*(column[valid_mask] for column in columns))
        return {
            name: _scatter(values, valid_mask)
            for name, values in zip(self.outputs, results)
        }

    def _derive(self, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
        """Preprocess the input columns over all bars, before those with missing values are filtered out."""
        return columns

    def _update(self, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
        raise NotImplementedError


class ExponentialAverages(StatefulIndicator):
    """EMAs and MACD of the close, seeded with the first close. Each is NaN until it has seen a full span."""

    inputs = ("close_price",)
    outputs = ("ema_50", "ema_200", "macd")

    def __init__(self):
        self.origin = np.nan
        self.span_12 = SeededEma(span_to_alpha(12))
        self.span_26 = SeededEma(span_to_alpha(26))
        self.span_50 = SeededEma(span_to_alpha(50))
        self.span_200 = SeededEma(span_to_alpha(200))

    def _update(self, close):
        # Center on the first close so that a constant series stays exactly constant. Otherwise min-max
        # scaling would amplify floating-point noise.
        if np.isnan(self.origin):
            self.origin = close[0]
        centered_close = close - self.origin
        return (
            self.origin + self.span_50.advance(centered_close, shown_from=50),
            self.origin + self.span_200.advance(centered_close, shown_from=200),
            self.span_12.advance(centered_close)
            - self.span_26.advance(centered_close, shown_from=26),
        )


class RelativeStrength(StatefulIndicator):
    """Relative strength index (RSI): smoothed gains as a percentage of gains plus losses; 100 until the first loss."""

    inputs = ("close_price",)
    outputs = ("rsi",)

    def __init__(self):
        self.closes = _Lag()
        self.gains = SeededEma(1 / WILDER_PERIOD)
        self.losses = SeededEma(1 / WILDER_PERIOD)

    def _update(self, close):
        change = close - self.closes.advance(close)
        avg_gain = self.gains.advance(np.fmax(change, 0))
        avg_loss = self.losses.advance(np.fmax(-change, 0), shown_from=WILDER_PERIOD)
        return (100 - _safe_percent(avg_loss, avg_gain + avg_loss),)


class AverageTrueRange(StatefulIndicator):
    """Average true range (ATR): the smoothed bar range, including gaps from the previous close; 0 during warm-up."""

    outputs = ("atr",)

    def __init__(self):
        self.closes = _Lag()
        self.ranges = SeededEma(1 / WILDER_PERIOD, seed=WILDER_PERIOD)

    def _update(self, high, low, close):
        true_range = _true_range(high, low, self.closes.advance(close))
        return (self.ranges.advance(true_range, shown_from=WILDER_PERIOD, hidden=0.0),)


class DirectionalMovement(StatefulIndicator):
    """Directional indicators (+DI and -DI, as percentages of the true range) and the average directional index (ADX).

    Only the larger of each bar's up and down moves counts. All three outputs are 0 during warm-up.
    """

    outputs = ("di_positive", "di_negative", "adx")

    def __init__(self):
        self.highs = _Lag()
        self.lows = _Lag()
        self.closes = _Lag()
        self.ups, self.downs, self.ranges, self.strength = (
            SeededEma(1 / WILDER_PERIOD, seed=WILDER_PERIOD) for _ in range(4)
        )

    def _update(self, high, low, close):
        previous_close = self.closes.advance(close)
        move_slice = slice(int(np.isnan(previous_close[0])), None)
        up_move = (high - self.highs.advance(high))[move_slice]
        down_move = (self.lows.advance(low) - low)[move_slice]
        move_count = self.ranges.seen + np.arange(1, len(up_move) + 1)

        atr = self.ranges.advance(_true_range(high, low, previous_close)[move_slice])
        plus_di = _safe_percent(
            self.ups.advance(np.where(up_move > np.maximum(down_move, 0), up_move, 0)),
            atr,
        )
        minus_di = _safe_percent(
            self.downs.advance(
                np.where(down_move > np.maximum(up_move, 0), down_move, 0)
            ),
            atr,
        )
        dx = _safe_percent(abs(plus_di - minus_di), plus_di + minus_di)[
            move_count >= WILDER_PERIOD
        ]

        results = np.zeros((3, len(close)))
        results[:2, move_slice] = np.where(
            move_count > WILDER_PERIOD, (plus_di, minus_di), 0
        )
        results[2, len(close) - len(dx) :] = self.strength.advance(
            dx, WILDER_PERIOD, hidden=0.0
        )
        return tuple(results)


class ForceIndex(StatefulIndicator):
    """Force index: the EMA of price change times volume. The change uses the prior bar even if its close is missing."""

    inputs = ("close_price", "volume")
    outputs = ("force_index",)

    def __init__(self):
        self.closes = _Lag()
        self.forces = SeededEma(span_to_alpha(13))

    def _derive(self, close, volume):
        return ((close - self.closes.advance(close)) * volume,)

    def _update(self, force):
        return (self.forces.advance(force, shown_from=13),)


class CommodityChannel(StatefulIndicator):
    """Commodity channel index (CCI). Not recursive, but no window aggregate computes the mean absolute deviation."""

    outputs = ("cci",)

    def __init__(self):
        self.earlier = np.full(CCI_PERIOD - 1, np.nan)

    def _derive(self, high, low, close):
        typical_price = np.concatenate((self.earlier, (high + low + close) / 3))
        self.earlier = typical_price[1 - CCI_PERIOD :]
        # Center each window on the current price so that constant prices have a deviation of exactly 0.
        centered_windows = (
            sliding_window_view(typical_price, len(close))
            - typical_price[CCI_PERIOD - 1 :]
        )
        mean = sum(centered_windows) / CCI_PERIOD
        return -mean, sum(abs(centered_windows - mean)) / CCI_PERIOD

    def _update(self, diff_from_mean, mean_abs_deviation):
        return (
            diff_from_mean
            / np.where(mean_abs_deviation == 0, np.nan, CCI_SCALE * mean_abs_deviation),
        )


class OnBalanceVolume(StatefulIndicator):
    """On-balance volume (OBV). Only needed for streaming; batch jobs compute the running sum with a window function."""

    inputs = ("close_price", "volume")
    outputs = ("obv",)

    def __init__(self):
        self.closes = _Lag()
        self.total = 0.0

    def _derive(self, close, volume):
        return (np.where(close < self.closes.advance(close), -volume, volume),)

    def _update(self, signed_volume):
        totals = _accumulate(np.add, self.total, signed_volume)
        self.total = totals[-1]
        return (totals,)


class ParabolicSar(StatefulIndicator):
    """Parabolic stop and reverse (SAR).

    A downtrend is handled as an uptrend on negated prices, so both share the same logic. ``stop`` and ``extreme``
    are stored multiplied by the current ``direction`` (1 or -1).
    """

    outputs = ("psar",)

    def __init__(self):
        self.seen = 0
        self.direction = 1
        self.stop = self.extreme = np.nan
        self.factor = PSAR_STEP
        self.highs, self.older_highs = _Lag(), _Lag()
        self.lows, self.older_lows = _Lag(), _Lag()

    def _update(self, high, low, close):
        previous_high = self.highs.advance(high)
        previous_low = self.lows.advance(low)
        uptrend_prices = np.array(
            [high, low, previous_low, self.older_lows.advance(previous_low)]
        )
        downtrend_prices = -np.array(
            [low, high, previous_high, self.older_highs.advance(previous_high)]
        )
        prices_by_direction = {
            1: uptrend_prices.tolist(),
            -1: downtrend_prices.tolist(),
        }

        sar_values = close[: max(2 - self.seen, 0)].tolist()
        sar = sar_values[-1] if sar_values else self.stop
        extreme_point = self.extreme if self.seen else float(high[0])
        direction = self.direction
        acceleration = self.factor
        highs, lows, lag1_lows, lag2_lows = prices_by_direction[direction]
        for i in range(len(sar_values), len(close)):
            sar += acceleration * (extreme_point - sar)
            if lows[i] < sar:
                direction = -direction
                sar = -extreme_point
                extreme_point = -lows[i]
                acceleration = PSAR_STEP
                highs, lows, lag1_lows, lag2_lows = prices_by_direction[direction]
            else:
                if highs[i] > extreme_point:
                    extreme_point = highs[i]
                    acceleration = min(acceleration + PSAR_STEP, PSAR_CAP)
                if lag2_lows[i] < sar:
                    sar = lag2_lows[i]
                elif lag1_lows[i] < sar:
                    sar = lag1_lows[i]
            sar_values.append(direction * sar)

        self.seen += len(close)
        self.direction, self.stop, self.extreme, self.factor = (
            direction,
            sar,
            extreme_point,
            acceleration,
        )
        return (np.array(sar_values),)


_INDICATOR_CLASSES = (
    ExponentialAverages,
    RelativeStrength,
    AverageTrueRange,
    DirectionalMovement,
    ForceIndex,
    CommodityChannel,
    OnBalanceVolume,
    ParabolicSar,
)


def create_indicators(names: Iterable[str]) -> list[StatefulIndicator]:
    """Create new instances of the indicators that produce the named output columns."""
    requested = set(names)
    return [
        indicator_cls()
        for indicator_cls in _INDICATOR_CLASSES
        if requested.intersection(indicator_cls.outputs)
    ]
