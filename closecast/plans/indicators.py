"""Technical indicators on daily bars: per-family reports, the full indicator table and its incremental refresh."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closecast.columns import BAR_KEY
from closecast.operators import bars, feed, indicators, smoothed
from closecast.operators.scan import Scan
from closecast.operators.series import DAILY, prepare_histories
from closecast.runtime import materialize
from closecast.settings import DEFAULTS, Settings
from closecast.sources.schemas import BAR_FEED, DAILY_BARS, INDICATOR_TABLE
from closecast.sources.store import Store


def _compute_indicators(store: Store, *names: str) -> DataFrame:
    return indicators.with_indicators(
        prepare_histories(store.read(DAILY_BARS)), names, keep=BAR_KEY
    )


def _compute_smoothed_indicators(
    store: Store, transform: Callable[[DataFrame, Scan], DataFrame], *names: str
) -> DataFrame:
    return transform(prepare_histories(store.read(DAILY_BARS)), Scan(DAILY)).select(
        *BAR_KEY, *names
    )


def simple_moving_averages(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute simple moving averages of the close (50 bars) and volume (20 bars)."""
    return _compute_indicators(
        Store(spark, input_dir, store_dir), "sma_50", "volume_sma"
    )


def bollinger_bands(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute Bollinger Bands two population standard deviations above and below the 15-bar mean close."""
    return _compute_indicators(Store(spark, input_dir, store_dir), "bb_high", "bb_low")


def rolling_vwap(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the 14-bar volume-weighted average of the typical price (VWAP)."""
    return _compute_indicators(Store(spark, input_dir, store_dir), "vwap")


def money_flow_index(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the 14-bar MFI: the percentage of money flow from bars with a rising typical price."""
    return _compute_indicators(Store(spark, input_dir, store_dir), "mfi")


def stochastic_oscillator(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the close's position in its 14-bar range: stochastic %K, its 3-bar mean %D, and Williams %R."""
    return _compute_indicators(
        Store(spark, input_dir, store_dir), "stochastic_k", "stochastic_d", "williams_r"
    )


def commodity_channel_index(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the CCI: the typical price's deviation from its 20-bar mean, in scaled mean absolute deviations."""
    return _compute_indicators(Store(spark, input_dir, store_dir), "cci")


def price_channels(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the 20-bar Donchian and Keltner channels."""
    return _compute_indicators(
        Store(spark, input_dir, store_dir),
        "donchian_high",
        "donchian_low",
        "keltner_high",
        "keltner_low",
    )


def price_returns(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the one-bar log return and the 12-bar percentage rate of change."""
    return _compute_indicators(
        Store(spark, input_dir, store_dir), "log_return", "price_rate_of_change"
    )


def chaikin_money_flow(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the 20-bar Chaikin money flow: the volume-weighted position of the close in each bar's range."""
    return _compute_indicators(Store(spark, input_dir, store_dir), "chaikin_money_flow")


def on_balance_volume(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute OBV: the cumulative sum of volume, negated on bars where the close fell."""
    return _compute_indicators(Store(spark, input_dir, store_dir), "obv")


def exponential_averages(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute EMAs of the close with spans 50 and 200, and the MACD line (EMA 12 minus EMA 26)."""
    return _compute_smoothed_indicators(
        Store(spark, input_dir, store_dir),
        smoothed.with_momentum,
        "ema_50",
        "ema_200",
        "macd",
    )


def relative_strength_index(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the 14-bar RSI: smoothed gains as a percentage of smoothed absolute price changes."""
    return _compute_smoothed_indicators(
        Store(spark, input_dir, store_dir), smoothed.with_momentum, "rsi"
    )


def average_true_range(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the 14-bar smoothed true range (ATR), which is 0 until 14 bars are available."""
    return _compute_smoothed_indicators(
        Store(spark, input_dir, store_dir), smoothed.with_ranges, "atr"
    )


def directional_movement(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the 14-bar directional indicators and ADX trend strength, which are 0 during warm-up."""
    return _compute_smoothed_indicators(
        Store(spark, input_dir, store_dir),
        smoothed.with_ranges,
        "di_positive",
        "di_negative",
        "adx",
    )


def parabolic_sar(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the parabolic SAR. The acceleration factor increases by 0.02 at each new extreme, up to 0.2."""
    return _compute_indicators(Store(spark, input_dir, store_dir), "psar")


def force_index(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the force index: the EMA (span 13) of price change times volume."""
    return _compute_smoothed_indicators(
        Store(spark, input_dir, store_dir), smoothed.with_force, "force_index"
    )


def indicator_table(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the seven bar values and all 28 indicators for every stored bar, without filling nulls."""
    return indicators.build_feature_table(
        Store(spark, input_dir, store_dir).read(DAILY_BARS)
    )


def indicator_refresh(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the bars, incrementally refresh the indicator table, and return the upserted rows.

    Changes are detected by comparing the bars with the values the table was computed from, so bars merged by other
    jobs are also picked up. Only changed tickers are recomputed, and only rows from their first change on are written.
    """
    store = Store(spark, input_dir, store_dir)
    stored_bars = store.read(DAILY_BARS)
    table = store.table(INDICATOR_TABLE)
    if not table.exists():
        table.replace(indicators.build_feature_table(stored_bars))
    incoming_bars = materialize(feed.deliveries(store.read(BAR_FEED)))
    merged_bars = bars.merge_deliveries(stored_bars, incoming_bars)
    first_changed_dates = materialize(
        bars.find_first_changed_dates(merged_bars, table.read())
    )
    refreshed_indicators = table.upsert(
        indicators.compute_features_since(merged_bars, first_changed_dates)
    )
    store.table(DAILY_BARS).upsert(bars.to_stored_bars(incoming_bars, stored_bars))
    return refreshed_indicators


def serving_window_drift(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure training-serving skew in long-lookback indicators: full history versus the latest bars only."""
    return indicators.compute_window_drift(
        Store(spark, input_dir, store_dir).read(DAILY_BARS), settings.serving_bars
    )
