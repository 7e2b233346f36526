"""Tests for intraday retraining: basket selection, candidate vs. incumbent comparison, and model serving."""

from dataclasses import replace
from datetime import date, datetime, time, timedelta
from types import SimpleNamespace

import numpy as np
import pytest

from closecast.columns import FEATURE_COLUMNS, TARGET_COLUMN
from closecast.functions.architectures import Ridge
from closecast.operators import registry, rematch
from closecast.plans.datasets import Dataset
from closecast.plans.intraday_cycle import intraday_retraining
from closecast.plans.intraday_serving import intraday_prediction
from closecast.settings import Settings
from closecast.sources import schemas
from closecast.sources.store import RunConflictError, Store
from closecast.sources.tables import MissingTableError
from tests.brute_force import load_tensors
from tests.support import NOON, index_by_key, make_df

MORNING_SETTINGS = Settings(date(2025, 3, 12), time(7), n_trials=4)
EVENING_SETTINGS = replace(MORNING_SETTINGS, start_time=time(18))
BASKETS = {1: ["A", "B"], 2: ["C"], 3: ["A"], 4: ["B"], 5: ["SHORT"]}


def closes() -> dict[str, np.ndarray]:
    """Generate synthetic close prices with a regime shift after the morning run: permanent for A and B, temporary for C."""
    minute = np.arange(1000)
    rng = np.random.default_rng(0)
    old_regime = np.sin(minute / 1.3)
    new_regime = np.sin(minute / 5)
    signals = {
        "A": np.where(minute < 420, old_regime, new_regime),
        "B": np.where(minute < 420, 2 * old_regime, 2 * new_regime),
        "C": np.where(
            (minute < 420) | (minute > 600), old_regime, rng.normal(0, 3, len(minute))
        ),
        "SHORT": old_regime[:50],
    }
    return {
        ticker: 100 + signal + rng.normal(0, 0.02, len(signal))
        for ticker, signal in signals.items()
    }


def write_input_tables(spark, input_dir) -> None:
    trades = []
    for ticker, prices in closes().items():
        for minute, price in enumerate(prices.tolist()):
            for second, offset in enumerate((0.1, -0.1, 0.0)):
                timestamp = datetime(2025, 3, 12) + timedelta(
                    minutes=minute, seconds=second
                )
                trade = {
                    "tick_id": len(trades),
                    "ticker": ticker,
                    "price": price + offset,
                    "quantity": 5,
                }
                trades.append(
                    trade | {"traded_at": timestamp, "received_at": timestamp}
                )
    watchlist = [
        {"basket_id": basket, "list_pos": position, "ticker": ticker}
        for basket, tickers in BASKETS.items()
        for position, ticker in enumerate(tickers)
    ]
    daily_version = {
        "basket_id": 1,
        "version_no": "1",
        "model_run_id": "daily",
        "alias_name": "Production",
        "created_at": NOON,
    }
    for spec, rows in (
        (schemas.TRADE_TICKS, trades),
        (schemas.WATCHLIST, watchlist),
        (schemas.MODEL_VERSIONS, [daily_version]),
    ):
        make_df(spark, spec, rows).write.parquet(
            str(input_dir / f"{spec.name}.parquet")
        )


def get_live_lineage(store: Store):
    specs = (
        schemas.WATCHLIST,
        schemas.MODEL_VERSIONS,
        schemas.MODEL_RUNS,
        schemas.DATASET_RUNS,
    )
    return registry.get_interval_lineage(*map(store.read, specs), 1)


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory) -> SimpleNamespace:
    """Run initial training, then a requested retraining that fails between registration and comparison and is retried."""
    input_dir = tmp_path_factory.mktemp("trades")
    store_dir = str(tmp_path_factory.mktemp("retrained"))
    write_input_tables(spark, input_dir)
    store = Store(spark, str(input_dir), store_dir)

    def retrain(settings: Settings, requested_by: str | None = None) -> dict:
        result_df = intraday_retraining(
            spark, str(input_dir), store_dir, settings, [1], requested_by=requested_by
        )
        return index_by_key(result_df, "basket_id")

    first_run = retrain(MORNING_SETTINGS)
    lineage_df = get_live_lineage(store)
    initial_lineage = index_by_key(lineage_df, "basket_id")
    decision_rows = [
        (basket, initial_lineage[basket]["model_run_id"], basket < 3)
        for basket in (1, 2, 3)
    ] + [(4, "replaced", True)]
    decisions = [
        dict(zip(("basket_id", "model_run_id", "retrain"), row), interval_minutes=1)
        for row in decision_rows
    ]
    store.runs(schemas.INTRADAY_DECISIONS).write(
        "noon", make_df(spark, schemas.INTRADAY_DECISIONS, decisions)
    )

    def simulate_failure(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rematch, "forecasts_on", simulate_failure)
        retrain(EVENING_SETTINGS, "noon")
    lineage_after_failure = index_by_key(get_live_lineage(store), "basket_id")
    second_run = retrain(EVENING_SETTINGS, "noon")
    results = {
        "first": first_run,
        "before": initial_lineage,
        "meanwhile": lineage_after_failure,
        "second": second_run,
    }
    return SimpleNamespace(
        inputs=str(input_dir),
        store=store,
        retrain=retrain,
        lineage=lineage_df,
        **results,
    )


def summarize_decisions(decisions: dict) -> dict:
    columns = ("trained", "promoted", "old_version", "new_version")
    return {
        basket: tuple(row[name] for name in columns)
        for basket, row in decisions.items()
    }


def test_initial_models_are_promoted_and_use_no_future_data(day):
    promoted = {1: (True, True, None, 2)} | dict.fromkeys(
        (2, 3, 4), (True, True, None, 1)
    )
    assert summarize_decisions(day.first) == promoted | {5: (False, False, None, None)}
    steps_df = Dataset(day.store, f"{MORNING_SETTINGS.run_id}-1min").steps()
    assert steps_df.selectExpr("max(bar_start)").first()[0] < MORNING_SETTINGS.run_time


def test_retrains_only_requested_baskets_and_promotes_only_better_candidates(day):
    assert summarize_decisions(day.second) == {
        1: (True, True, 2, 3),
        2: (True, False, 1, 1),
    }
    versions = day.store.read(schemas.MODEL_VERSIONS).where("basket_id < 3").collect()
    assert sorted(
        (row.basket_id, row.version_no, row.alias_name) for row in versions
    ) == [
        (1, "1", "Production"),
        (1, "2", None),
        (1, "3", "Production@1min"),
        (2, "1", "Production@1min"),
        (2, "2", None),
    ]


def test_candidate_is_served_only_after_promotion(spark, day):
    assert day.meanwhile == day.before
    forecasts_df = intraday_prediction(
        spark, day.inputs, day.store.folder.path, EVENING_SETTINGS, [1]
    )
    served = forecasts_df.join(
        day.store.read(schemas.MODEL_VERSIONS), ["basket_id", "model_run_id"]
    ).collect()
    assert {(row.basket_id, row.version_no) for row in served} == {
        (1, "3"),
        (2, "1"),
        (3, "1"),
        (4, "1"),
    }


def test_incumbent_and_candidate_mape_match_reference_on_new_test_split(day):
    store = day.store
    steps = (
        Dataset(store, f"{EVENING_SETTINGS.run_id}-1min")
        .steps()
        .toArrow()
        .to_pandas()
        .sort_values("step_no")
    )
    runs_df = store.read(schemas.MODEL_VERSIONS).join(
        store.read(schemas.MODEL_RUNS), ["basket_id", "model_run_id"]
    )
    models = index_by_key(runs_df, "basket_id", "version_no")
    tensors = load_tensors(store.read(schemas.MODEL_WEIGHTS).toArrow())
    scaler_ranges = index_by_key(
        store.read(schemas.SCALER_RANGES), "dataset_run_id", "ticker", "feature"
    )

    for basket, row in day.second.items():
        test_split = steps[
            (steps.basket_id == basket) & (steps.step_no >= steps.n_steps * 4 // 5)
        ]
        values = np.array(
            [
                test_split[test_split.ticker == ticker][
                    [*FEATURE_COLUMNS, TARGET_COLUMN]
                ]
                for ticker in BASKETS[basket]
            ]
        )
        for metric, version in (
            ("incumbent_mape", row["old_version"]),
            ("candidate_mape", row["old_version"] + 1),
        ):
            model, tickers = models[basket, str(version)], BASKETS[basket]
            model_ranges = [
                [
                    scaler_ranges[model["dataset_run_id"], t, name]
                    for name in (*FEATURE_COLUMNS, TARGET_COLUMN)
                ]
                for t in tickers
            ]
            low, high = (
                np.array(
                    [
                        [r[bound] for r in ticker_ranges]
                        for ticker_ranges in model_ranges
                    ]
                )
                for bound in ("data_min", "data_max")
            )
            span = np.where(high > low, high - low, 1)
            inputs = ((values - low[:, None]) / span[:, None])[:, :-1, :-1]
            predictions = (
                Ridge().encode(tensors[model["model_run_id"]], inputs, 30) * span[:, -1]
                + low[:, -1]
            )
            assert row["n_compared"] == predictions.size
            assert row[metric] == pytest.approx(
                np.abs(predictions / values[:, 30:, -1].T - 1).mean(), rel=1e-6
            )


def test_model_with_missing_ticker_produces_no_forecasts(day):
    steps_df = (
        Dataset(day.store, f"{EVENING_SETTINGS.run_id}-1min")
        .steps()
        .where("ticker != 'A' AND step_no < 31")
    )
    artifact_dfs = map(day.store.read, (schemas.SCALER_RANGES, schemas.MODEL_WEIGHTS))
    forecasts_df = rematch.forecasts_on(steps_df, day.lineage, *artifact_dfs, 30)
    assert set(index_by_key(forecasts_df, "basket_id", "ticker", "step_no")) == {
        (2, "C", 29),
        (2, "C", 30),
    }


def test_candidate_is_not_promoted_on_tie_or_missing_forecast(spark):
    rows = [(1, "A", 11.0, 11.0), (2, "A", 12.0, 10.0), (2, "NEW", 12.0, None)]
    rows += [(3, "A", 10.0, 12.0), (3, "B", None, 9.0)]
    forecasts_df = spark.createDataFrame(
        rows, "basket_id int, ticker string, candidate double, incumbent double"
    )
    candidate_df, incumbent_df = (
        forecasts_df.selectExpr(
            "basket_id",
            "ticker",
            "0 AS step_no",
            "10D AS actual_price",
            f"{role} AS predicted_price",
        )
        for role in ("candidate", "incumbent")
    )
    scores = index_by_key(
        rematch.compare_models(candidate_df, incumbent_df.dropna()), "basket_id"
    )
    assert {basket: row["promoted"] for basket, row in scores.items()} == {
        1: False,
        2: True,
        3: False,
    }


def test_repeated_empty_and_invalid_requests_register_no_versions(day):
    night_settings = replace(EVENING_SETTINGS, start_time=time(23))
    no_retrain_df = (
        day.store.runs(schemas.INTRADAY_DECISIONS).read("noon").where("NOT retrain")
    )
    day.store.runs(schemas.INTRADAY_DECISIONS).write("quiet", no_retrain_df)
    assert day.retrain(EVENING_SETTINGS, "noon") == day.second
    with pytest.raises(RunConflictError):
        day.retrain(EVENING_SETTINGS)
    with pytest.raises(MissingTableError):
        day.retrain(night_settings, "unknown")
    assert day.retrain(night_settings, "quiet") == {}
    assert day.store.read(schemas.MODEL_VERSIONS).count() == 7
