"""Serving and monitoring jobs for models trained on intraday bars."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from closecast.columns import BAR_KEY, BAR_VALUE_COLUMNS
from closecast.functions.sql import with_sql_columns
from closecast.operators import model_inputs, outcomes, registry, ticks
from closecast.operators.intraday import with_bar_values
from closecast.operators.monitoring import only_scored
from closecast.operators.skew import top_n_per_key
from closecast.plans.datasets import get_interval_run_id
from closecast.plans.prediction import LiveModels
from closecast.runtime import run_in_parallel, materialize, releasing_scratch
from closecast.settings import DEFAULTS, Settings
from closecast.sources.schemas import (
    DATASET_RUNS,
    INTRADAY_DECISIONS,
    INTRADAY_FORECASTS,
    INTRADAY_PERFORMANCE_LOG,
    MODEL_RUNS,
    MODEL_VERSIONS,
    TRADE_TICKS,
    WATCHLIST,
)
from closecast.sources.store import Store
from closecast.sources.tables import days_between, get_distinct_days

LOOK_BACK_DAYS = 30


def get_lookback_start(settings: Settings, days: int) -> date:
    """Return the start of the lookback window, ``days`` days before the business date."""
    if days < 0:
        raise ValueError("days must not be negative")
    return settings.today - timedelta(days=days)


def _run_per_interval(
    spark: SparkSession, intervals: Sequence[int], func: Callable[[int], DataFrame]
) -> DataFrame:
    bar_intervals = sorted(set(map(ticks.checked_interval, intervals)))
    return reduce(
        DataFrame.unionByName,
        run_in_parallel(spark, *(partial(func, minutes) for minutes in bar_intervals)),
    )


def _load_intraday_bars(
    store: Store,
    settings: Settings,
    since: date,
    tickers: DataFrame,
    minutes: int,
    n_bars: int | None = None,
) -> DataFrame:
    trades = ticks.of_finished_bars(
        store.read(TRADE_TICKS), minutes, since, settings.run_time
    )
    return ticks.resample(trades, minutes, tickers, n_bars)


def _compute_forecasts(
    store: Store, settings: Settings, since: date, minutes: int
) -> DataFrame:
    tables = map(store.read, (WATCHLIST, MODEL_VERSIONS, MODEL_RUNS, DATASET_RUNS))
    lineage = materialize(registry.get_interval_lineage(*tables, minutes))
    tickers = model_inputs.model_tickers(model_inputs.live_models(lineage))
    bars = _load_intraday_bars(
        store, settings, since, tickers, minutes, settings.serving_bars
    )
    conformed_bars = with_sql_columns(
        with_bar_values(bars), bar_date="bar_start"
    ).select(*BAR_KEY, *BAR_VALUE_COLUMNS)
    lookback_bars = materialize(
        top_n_per_key(
            conformed_bars, ["ticker"], "bar_date DESC", settings.serving_bars
        )
    )

    models = LiveModels(store, settings, lineage=lineage, bars=lookback_bars)
    prices = materialize(models.forecast(models.inputs(), "close_price"))
    store.report(
        f"prediction-{get_interval_run_id(settings, minutes)}", models.unserved(prices)
    )
    last_starts = models.ready.selectExpr(
        "basket_id", "try_element_at(calendar, -1) AS last_start"
    )
    forecasts = with_sql_columns(
        prices.join(last_starts, "basket_id"),
        interval_minutes=str(minutes),
        last_close="notes[0]",
    )
    return forecasts.select(*INTRADAY_FORECASTS.columns)


@releasing_scratch()
def _publish_forecasts(
    store: Store, settings: Settings, since: date, intervals: Sequence[int]
) -> DataFrame:
    forecasts = _run_per_interval(
        store.spark, intervals, partial(_compute_forecasts, store, settings, since)
    )
    return store.table(INTRADAY_FORECASTS).upsert(forecasts)


def intraday_prediction(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    settings: Settings = DEFAULTS,
    intervals: Sequence[int] = (1, 5),
    days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Forecast prices with each basket's live intraday model and upsert them into the forecasts table.

    The job runs as of the configured date and start time, using only trades from the last ``days`` days that had
    arrived and belong to closed bars. Any point in time can therefore be replayed, and reruns are idempotent. Forecasts
    are keyed by ``last_start``, the start of the basket's latest bar. Baskets with no live model for the interval, or
    whose members have too few trades, are reported as findings. Daily predictions are not affected.
    """
    return _publish_forecasts(
        Store(spark, input_dir, store_dir),
        settings,
        get_lookback_start(settings, days),
        intervals,
    )


def _compute_forecast_errors(
    store: Store, settings: Settings, since: date, minutes: int
) -> DataFrame:
    recent_forecasts = store.read(
        INTRADAY_FORECASTS, days_between(since, settings.today)
    )
    forecasts = recent_forecasts.filter(f"interval_minutes = {minutes}")
    # Bars before the earliest forecast are not needed for scoring.
    first_forecast_day = min(
        get_distinct_days(forecasts, "last_start"), default=settings.today
    )
    bars = _load_intraday_bars(
        store,
        settings,
        first_forecast_day,
        forecasts.select("ticker").distinct(),
        minutes,
    )
    return outcomes.with_errors(
        forecasts, materialize(bars.select("ticker", "bar_start", "close_price"))
    )


@releasing_scratch()
def _monitor_forecasts(
    store: Store, settings: Settings, since: date, intervals: Sequence[int]
) -> DataFrame:
    errors = materialize(
        _run_per_interval(
            store.spark,
            intervals,
            partial(_compute_forecast_errors, store, settings, since),
        )
    )
    decisions = outcomes.decide_retraining(
        errors, settings.mape_max, settings.direction_min
    )
    stored_decisions, _ = run_in_parallel(
        store.spark,
        lambda: store.runs(INTRADAY_DECISIONS).write(settings.run_id, decisions),
        lambda: store.table(INTRADAY_PERFORMANCE_LOG).upsert(only_scored(errors)),
    )
    return stored_decisions


def intraday_monitoring(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    settings: Settings = DEFAULTS,
    intervals: Sequence[int] = (1, 5),
    days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Score the intraday forecasts of the last ``days`` days, log their errors, and flag models for retraining.

    Forecasts whose bar is still open are deferred to a later run, and those whose bar was updated by late-arriving
    trades are rescored. A model is flagged if any member's mean error or directional accuracy breaches its threshold.
    Raises an error if the store has no intraday forecasts.
    """
    return _monitor_forecasts(
        Store(spark, input_dir, store_dir),
        settings,
        get_lookback_start(settings, days),
        intervals,
    )
