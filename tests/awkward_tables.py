"""Small input tables covering edge cases. All tickers, prices and malformed strings are synthetic test data."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np

from closecast.columns import BAR_VALUE_COLUMNS, FEATURE_COLUMNS
from closecast.sources import schemas
from tests.support import INF, NAN, NOON, TODAY, write_input_file, make_random_walk_bars

LARGE_BASKET_TICKERS = [f"C{index:02d}" for index in range(18)]
FEATURE_SUBSET = ["rsi", "close_price", "ema_200", "volume"]

# Basket ID, model type, tickers and features of each production model.
LIVE_MODELS = [
    (1, "lstm", ["PLAIN", "HOLES", "ALTERNATE"], list(FEATURE_COLUMNS)),
    (2, "lstm_attention", ["LATE", "PLAIN", "DELISTED"], FEATURE_SUBSET),
    (3, "lstm_cross_attention", ["SHORT", "HOLES", "NO_VOLUME"], FEATURE_SUBSET),
    (4, "lstm_cross_attention", LARGE_BASKET_TICKERS, FEATURE_SUBSET),
    (5, None, LARGE_BASKET_TICKERS[::-1], FEATURE_SUBSET),
    (6, "transformer", ["PLAIN"], FEATURE_SUBSET),
    (7, "lstm", ["PLAIN", "UNKNOWN", "plain"], [*FEATURE_SUBSET, "mood", "target"]),
    (8, "lstm", ["SINGLE", "SHORT"], FEATURE_SUBSET),
    (100, "lstm", ["PLAIN"], FEATURE_SUBSET),
    (101, "lstm_attention", ["PLAIN"], FEATURE_SUBSET),
    (102, "lstm_cross_attention", ["PLAIN", "HALTED"], FEATURE_SUBSET),
    (103, "lstm_attention", ["PLAIN", "HALTED"], FEATURE_SUBSET),
    (104, "lstm", ["PLAIN"], FEATURE_SUBSET),
    (105, "lstm", ["PLAIN"], FEATURE_SUBSET),
    (106, "lstm", ["PLAIN", "HALTED"], FEATURE_SUBSET),
]


def _bars() -> list[dict]:
    dirty_bars = make_random_walk_bars("HOLES", 330, 2)
    for row_index, bar in enumerate(dirty_bars):
        for column_index, name in enumerate(BAR_VALUE_COLUMNS):
            if row_index in (0, 1, 329) or row_index % 97 == 3 * column_index:
                bar[name] = (None, NAN, INF, -INF)[(row_index + column_index) % 4]
    dirty_bars[150]["close_price"] = 0.0
    dirty_bars[160] |= {"high_price": 1.0, "low_price": 999.0}
    dirty_bars[170]["close_price"] = -4.0

    halted_bars = make_random_walk_bars("HALTED", 300, 3)
    for bar in halted_bars[:25] + halted_bars[220:260]:
        bar |= dict.fromkeys(BAR_VALUE_COLUMNS[:4], 33.3) | {"volume": 0.0}

    return [
        *make_random_walk_bars("PLAIN", 420, 1),
        *dirty_bars,
        *halted_bars,
        *make_random_walk_bars("ALTERNATE", 210, 4, step=2),
        *make_random_walk_bars("LATE", 205, 5, last=TODAY),
        *make_random_walk_bars("DELISTED", 1000, 6, last=TODAY - timedelta(days=215)),
        *make_random_walk_bars("SHORT", 20, 7),
        *make_random_walk_bars("SINGLE", 1, 8),
        *make_random_walk_bars("lower", 32, 9),
        *(
            bar | {"volume": None}
            for bar in make_random_walk_bars("NO_VOLUME", 220, 10)
        ),
        *(
            bar | {"close_price": NAN}
            for bar in make_random_walk_bars("NO_CLOSE", 40, 11)
        ),
        *(
            bar | dict.fromkeys(BAR_VALUE_COLUMNS[:4], 8.0)
            for bar in make_random_walk_bars("FLAT", 60, 12)
        ),
        *(
            bar
            for seed, ticker in enumerate(LARGE_BASKET_TICKERS, 20)
            for bar in make_random_walk_bars(ticker, 200 + seed, seed)
        ),
    ]


def _make_watchlist() -> list[dict]:
    tickers_by_basket = {
        1: ["PLAIN", "HOLES", "PLAIN", "ALTERNATE"],
        2: ["NEW", "LATE", "DELISTED"],
        3: ["SHORT", "HOLES"],
        4: LARGE_BASKET_TICKERS,
        5: ["NO_VOLUME", "PLAIN"],
        6: ["plain", "PLAIN ", "ＰＬＡＩＮ", ""],
        7: ["HALTED", "UNKNOWN"],
        8: ["SINGLE", "lower", "FLAT"],
        -9: ["HOLES"],
    }
    # Make one ticker a hot key so that joins have to salt it. Most of these baskets cannot be trained.
    tickers_by_basket |= {
        basket_id: ["PLAIN", "SHORT"] if basket_id > 102 else ["PLAIN"]
        for basket_id in range(100, 170)
    }
    return [
        {"basket_id": basket_id, "list_pos": 3000 * position - 5000, "ticker": ticker}
        for basket_id, tickers in tickers_by_basket.items()
        for position, ticker in enumerate(tickers)
    ]


def _make_bar_feed(bars: list[dict]) -> list[dict]:
    def make_feed_row(bar: dict, **overrides) -> dict:
        raw_values = {
            name: None if bar[name] is None else repr(bar[name])
            for name in BAR_VALUE_COLUMNS
        }
        key = {"ticker": bar["ticker"], "bar_time": f"{bar['bar_date']} 00:00:00-04:00"}
        return key | raw_values | {"fetched_at": NOON} | overrides

    plain_bars = [bar for bar in bars if bar["ticker"] == "PLAIN"]
    next_bar = plain_bars[-1] | {"bar_date": TODAY}
    raw_numbers = [
        " 12.5 ",
        "+1e2",
        "-.5E-1",
        "7.",
        "",
        "NaN",
        "inf",
        "N/A",
        "1,204.50",
        "1e999",
        "1d",
        "0x10",
        "１２",
    ]
    raw_numbers += ["\t3", "4\n", ".", "1e", "<html>" + "busy " * 1000]
    raw_timestamps = [
        "2025-02-30",
        "2025-3-1",
        "03/12/2025",
        "",
        None,
        "NaT",
        " 2025-03-01",
        "2025-03-0",
        "2024-02-29T09:30",
    ]
    rows = [
        make_feed_row(next_bar),
        make_feed_row(next_bar, close_price="111"),
        make_feed_row(
            next_bar, close_price="222", fetched_at=NOON - timedelta(hours=1)
        ),
        make_feed_row(plain_bars[-1] | {"bar_date": TODAY + timedelta(days=1)}),
        make_feed_row(plain_bars[-1], close_price="123.45"),
        make_feed_row(plain_bars[-2]),
        make_feed_row(plain_bars[-3], close_price=None),
        make_feed_row(next(bar for bar in bars if bar["ticker"] == "HOLES")),
        make_feed_row(plain_bars[-2], ticker="ALTERNATE"),
        make_feed_row(next_bar, ticker="UNLISTED"),
        *(make_feed_row(next_bar, ticker=ticker) for ticker in (None, "", " PLAIN")),
        *(
            make_feed_row(next_bar, ticker="NEW", bar_time=day)
            for day in ("2022-03-12", "2022-03-13")
        ),
        *(
            make_feed_row(next_bar, ticker="SHORT", bar_time=text)
            for text in raw_timestamps
        ),
        *(
            make_feed_row(bar, volume=text)
            for bar, text in zip(plain_bars[300:], raw_numbers)
        ),
        *(make_feed_row(bar) for bar in make_random_walk_bars("NEW", 230, 13)),
    ]
    rows_with_ids = [row | {"feed_id": feed_id} for feed_id, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[:15]


def _make_predictions() -> list[dict]:
    prices = [
        100.0,
        1.005,
        0.125,
        -2.675,
        None,
        NAN,
        INF,
        0.995,
        1e15 + 0.375,
        33.3,
        8.0,
    ]
    run_ids = ["run-1", "run-1", "run-2", None, "", "run-gone", "run-1"]
    tickers = [
        "PLAIN",
        "HOLES",
        "ALTERNATE",
        "HALTED",
        "LATE",
        "DELISTED",
        "lower",
        "FLAT",
        "NO_CLOSE",
        "UNKNOWN",
        "É",
    ]
    return [
        {
            "target_date": TODAY - timedelta(days=days_ago),
            "ticker": ticker,
            "predicted_price": prices[(days_ago + ticker_index) % len(prices)],
            "model_run_id": run_ids[(days_ago + 2 * ticker_index) % len(run_ids)],
            "logged_at": NOON,
        }
        for ticker_index, ticker in enumerate(tickers)
        for days_ago in (*range(12), 30, 31, 60, 71, 72, 180)
    ]


def _make_writes() -> list[dict]:
    rows = [
        (TODAY, "PLAIN", 1.0, "run-1", NOON - timedelta(days=9)),
        (TODAY, "HOLES", 2.0, "run-1", NOON),
        (TODAY, "HOLES", NAN, "", NOON),
        (TODAY, "HOLES", 4.0, "run-1", NOON - timedelta(seconds=1)),
        (TODAY - timedelta(days=1), "PLAIN", 120.0, "run-2", NOON),
        (TODAY - timedelta(days=3), "PLAIN", 121.0, None, NOON),
        (TODAY - timedelta(days=2), "HALTED", None, None, NOON),
        (TODAY + timedelta(days=1), "NEW", 5.0, "run-2", NOON),
        (None, "PLAIN", 6.0, "run-1", NOON),
        (TODAY, None, 7.0, "run-1", NOON),
    ]
    writes = [
        dict(zip(schemas.PREDICTION_WRITES.columns, (write_id, *row)))
        for write_id, row in enumerate(rows)
    ]
    return writes + writes[1::2]


def _make_ticks() -> list[dict]:
    rng = np.random.default_rng(0)
    # Span the New York DST transition, when clocks skip from 02:00 to 03:00.
    start = datetime(2025, 3, 8, 22)
    ticks = []
    for index in rng.permutation(3000).tolist():
        traded_at = start + timedelta(seconds=30 * (index if index % 4 else 700))
        ticks.append(
            {
                "tick_id": len(ticks) - 100,
                "ticker": "BUSY" if index % 10 else f"QUIET{index % 70}",
                "traded_at": traded_at,
                "price": float(rng.integers(9990, 10010)) / 100,
                "quantity": int(rng.integers(1, 500)),
                "received_at": traded_at
                + timedelta(seconds=float(rng.exponential(600))),
            }
        )
    edge_cases = [
        {"ticker": None},
        {"traded_at": None},
        {"quantity": None},
        {"quantity": 0},
        {"quantity": 2**55 + 1},
    ]
    edge_cases += [{"price": price} for price in (None, NAN, INF, 0.0, -1.0)]
    edge_cases += [
        {"traded_at": datetime(2031, 1, 1)},
        {"traded_at": datetime(1969, 12, 31, 23, 59, 30)},
        {"ticker": ""},
    ]
    for tick, edge_case in zip(ticks, edge_cases):
        tick |= edge_case
    for tick, delay in zip(
        ticks[50:],
        (timedelta(days=1), timedelta(days=1, microseconds=1), timedelta(hours=60)),
    ):
        tick["received_at"] = tick["traded_at"] + delay
    # Watchlist tickers with different start times and trade intervals; the last two have too few trades.
    trade_schedules = {
        "PLAIN": (400, 3),
        "HOLES": (230, 7),
        "HALTED": (300, 1),
        "SHORT": (199, 5),
        "LATE": (1, 1),
    }
    for ticker, (n_trades, interval_minutes) in trade_schedules.items():
        for index in range(n_trades):
            traded_at = start + timedelta(minutes=interval_minutes * (index + 9))
            trade = {
                "price": float(rng.uniform(50, 60)),
                "quantity": int(rng.integers(1, 500)),
            }
            timestamps = dict.fromkeys(("traded_at", "received_at"), traded_at)
            ticks.append(
                {"tick_id": len(ticks), "ticker": ticker, **trade, **timestamps}
            )
    return ticks + ticks[::9] + [ticks[200]] * 300


def _get_tensor_shapes(
    model_type: str | None, n: int, f: int, h: int
) -> dict[str, tuple[int, ...]]:
    attention = {
        "w_qkv": (3 * h, h),
        "b_qkv": (3 * h,),
        "w_proj": (h, h),
        "b_proj": (h,),
    }
    joint_lstm = {"w_ih": (4 * h, n * f), "w_hh": (4 * h, h), "b_gates": (4 * h,)}
    if model_type == "lstm_attention":
        return (
            joint_lstm
            | attention
            | {
                "w_mid": (h // 2, h),
                "b_mid": (h // 2,),
                "w_out": (n, h // 2),
                "b_out": (n,),
            }
        )
    if model_type == "lstm_cross_attention":
        per_ticker_lstm = {
            "w_ih": (n, 4 * h, f),
            "w_hh": (n, 4 * h, h),
            "b_gates": (n, 4 * h),
        }
        return per_ticker_lstm | attention | {"w_out": (1, h), "b_out": (1,)}
    return joint_lstm | {"w_out": (n, h), "b_out": (n,)}


def _make_metric_log(*entries: tuple) -> list[dict | None]:
    return [
        entry and dict(zip(("metric", "epoch_no", "score"), entry)) for entry in entries
    ]


class _RegistryBuilder:
    def __init__(self):
        self.datasets = {}
        self.runs = {}
        self.versions = []
        self.ranges = {}
        self.weights = {}
        rng = np.random.default_rng(1)
        for basket_id, model_type, tickers, features in LIVE_MODELS:
            self.add_chain(
                basket_id, model_type, json.dumps(tickers), json.dumps(features)
            )
            for ticker in tickers:
                for feature in {*features, "target"}:
                    data_max = (
                        1e7
                        if feature in ("volume", "obv", "volume_sma", "force_index")
                        else 300.0
                    )
                    self.ranges[f"data-{basket_id}", ticker, feature] = (
                        -data_max / (5 + len(ticker)),
                        data_max,
                    )
            for name, dims in _get_tensor_shapes(
                model_type, len(tickers), len(features), 8
            ).items():
                self.weights[f"run-{basket_id}", name] = (
                    dims,
                    rng.normal(0, 0.4, np.prod(dims)).tolist(),
                )
        self.damage_models()
        self.break_chains()
        self.add_challengers()

    def add_chain(
        self,
        basket_id: int,
        model_type: str | None = "lstm",
        tickers='["PLAIN"]',
        features='["rsi"]',
    ) -> None:
        json_fields = {"tickers_json": tickers, "feature_columns_json": features}
        self.datasets[f"data-{basket_id}"] = {"basket_id": basket_id, **json_fields}
        self.runs[f"run-{basket_id}"] = {
            "basket_id": basket_id,
            "dataset_run_id": f"data-{basket_id}",
            "model_type": model_type,
            "metrics": _make_metric_log(
                ("final_avg_mape_test", 0, 0.9), ("final_avg_mape_test", 0, 0.02)
            ),
        }
        self.versions.append((basket_id, "10", f"run-{basket_id}", "Production"))

    def damage_models(self) -> None:
        del self.weights["run-100", "w_hh"]
        self.weights["run-101", "w_mid"] = ((8, 4), [0.1] * 32)
        self.weights["run-102", "w_ih"][1][-1] = None
        self.weights["run-1", "unused"] = ((1,), [NAN])
        self.ranges["data-103", "HALTED", "rsi"] = (None, 1.0)
        self.ranges["data-1", "HOLES", "dividends"] = (0.25, 0.25)
        self.ranges["data-1", "HOLES", "target"] = (50.0, 50.0)
        self.ranges["data-106", "HALTED", "target"] = (0.0, INF)
        del self.ranges["data-104", "PLAIN", "target"]
        self.ranges["data-105", "HOLES", "rsi"] = (0.0, 1.0)
        self.ranges["data-gone", "PLAIN", "close_price"] = (200.0, 100.0)
        self.datasets["data-2"] |= {
            "scaler_tickers": ["LATE", "PLAIN", "DELISTED"],
            "tickers_json": '["LATE", "PL',
        }
        self.datasets["data-3"]["scaler_tickers"] = []

    def break_chains(self) -> None:
        invalid_ticker_lists = [
            '["A", "A"]',
            "[]",
            '["A", null]',
            '["A", 1]',
            "['A']",
            '["A"] x',
            '{"A": 1}',
            None,
        ]
        invalid_ticker_lists += ['[["A"]]', '["A",]']
        for basket_id, text in enumerate(invalid_ticker_lists, 110):
            self.add_chain(basket_id, tickers=text)
        self.add_chain(
            120,
            tickers=' [ "A\\u00e9\\"" ,\n"'
            + '", "'.join(map(str, range(5000)))
            + '" ] ',
        )
        for basket_id, dataset in ((121, None), (122, ""), (123, "data-gone")):
            self.add_chain(basket_id)
            self.runs[f"run-{basket_id}"]["dataset_run_id"] = dataset
        self.versions += [
            (124, "3", "run-gone", "Production"),
            (125, "3", None, "Production"),
        ]
        self.versions += [
            (126, "3", "run-1", "production"),
            (127, "1", "run-1", "Production"),
        ]
        self.versions += [
            (1, text, "run-2", "Production")
            for text in ("9", "011", "1234567890", "x", "11\n", "")
        ]
        valid_params = '"batch_size": 32, "hidden_size": 64, "num_layers": 2, "dropout_rate": 0.30000000000000004'
        params_json_cases = [
            f'{{{valid_params}, "learning_rate": 1e-2, "model_type": "lstm_attention"}}',
            f' {{"extra": [1, {{}}], "learning_rate": 1, {valid_params}, "model_type": null}} ',
            f'{{{valid_params}, "learning_rate": "0.1"}}',
            f'{{{valid_params}, "learning_rate": NaN}}',
            f'{{{valid_params}, "Learning_Rate": 0.1}}',
            f'{{{valid_params}, "learning_rate": 0.1}} x',
            f'{{{valid_params}, "learning_rate": 0.1}}]',
            f'{{{valid_params}, "learning_rate": 0.1}}}}',
            f'{{{valid_params}, "learning_rate": 0.1',
            f'[{{{valid_params}, "learning_rate": 0.1}}]',
            f'{{{valid_params.replace("32", "32.5")}, "learning_rate": 0.1}}',
            f'{{{valid_params.replace("32", "4294967296")}, "learning_rate": 0.1}}',
            f'{{{valid_params.replace("32", "true")}, "learning_rate": 0.1}}',
            f'{{{valid_params}, "learning_rate": 0.1}}'.replace('"', "'"),
            "",
            "null",
        ]
        for dataset, text in zip(self.datasets.values(), params_json_cases):
            dataset["best_params_json"] = text

    def add_challengers(self) -> None:
        started_at = NOON + timedelta(hours=1)
        epoch_metrics = [
            ("train_loss", 0, 0.5),
            ("test_loss", 0, 0.1),
            ("test_loss", 1, 0.2),
            ("test_loss", 2, 0.2),
        ]
        epoch_metrics += [
            ("test_loss", 0, NAN),
            ("test_loss", None, 0.0),
            ("Test_Loss", 5, 0.0),
            None,
            ("train_loss", 7, INF),
        ]
        for basket_id, score in (
            (1, 0.01),
            (2, 0.02),
            (3, NAN),
            (4, None),
            (5, 0.01),
            (6, 0.01),
            (124, NAN),
        ):
            metrics = _make_metric_log(
                *epoch_metrics[: 3 * basket_id - 2], ("final_avg_mape_test", 0, score)
            )
            self.runs[f"new-{basket_id}"] = {
                "basket_id": basket_id,
                "started_at": started_at,
                "metrics": metrics,
            }
            self.versions += [
                (basket_id, version, f"new-{basket_id}", "Staging")
                for version in ("99", "100")
                if basket_id != 5
            ]
        self.runs["run-4"]["metrics"] = _make_metric_log(
            ("final_avg_mape_test", 0, 0.001)
        )
        self.runs["run-6"]["metrics"] = _make_metric_log(
            ("final_avg_mape_test", 0, NAN), ("train_loss", 3, 0.1)
        )
        self.runs["run-7"]["metrics"] = None
        self.runs["run-8"]["metrics"] = []


def _make_holdout_outputs() -> list[dict]:
    rng = np.random.default_rng(2)
    series_keys = [
        ("run-1", "PLAIN"),
        ("run-1", "HOLES"),
        ("run-1", "UNKNOWN"),
        ("run-106", "HALTED"),
    ]
    series_keys += [("run-gone", "PLAIN")]
    values = [0.1, 0.1, 0.4, 0.7, 1 / 11, None, NAN]
    rows = [("run-2", "LATE", 5, 0.5, 0.6)]
    for run_id, ticker in series_keys:
        for sample_no in (*range(-3, 140), *range(4090, 4100), 9000, 20_000, 30_000):
            rows.append(
                (
                    run_id,
                    ticker,
                    sample_no,
                    *(values[index] for index in rng.integers(len(values), size=2)),
                )
            )
    return [dict(zip(schemas.HOLDOUT_OUTPUTS.columns, row)) for row in rows]


def write(folder: Path) -> None:
    bars, registry = _bars(), _RegistryBuilder()
    run_defaults = {"run_status": "FINISHED", "started_at": NOON}
    tables = [
        (schemas.DAILY_BARS, bars),
        (schemas.WATCHLIST, _make_watchlist()),
        (schemas.BAR_FEED, _make_bar_feed(bars)),
        (schemas.PREDICTIONS, _make_predictions()),
        (schemas.PREDICTION_WRITES, _make_writes()),
        (schemas.TRADE_TICKS, _make_ticks()),
        (schemas.HOLDOUT_OUTPUTS, _make_holdout_outputs()),
        (
            schemas.DATASET_RUNS,
            [
                {"dataset_run_id": k, "processed_at": NOON} | v
                for k, v in registry.datasets.items()
            ],
        ),
        (
            schemas.MODEL_RUNS,
            [
                {"model_run_id": key} | run_defaults | run
                for key, run in registry.runs.items()
            ],
        ),
        (schemas.MODEL_VERSIONS, [(*version, NOON) for version in registry.versions]),
        (
            schemas.SCALER_RANGES,
            [(*key, *bounds) for key, bounds in registry.ranges.items()],
        ),
        (
            schemas.MODEL_WEIGHTS,
            [(*key, *tensor) for key, tensor in registry.weights.items()],
        ),
    ]
    permute = np.random.default_rng(3).permutation
    for spec, rows in tables:
        records = [
            row if isinstance(row, dict) else dict(zip(spec.columns, row))
            for row in rows
        ]
        for row_indices in np.array_split(permute(len(records)), 2):
            write_input_file(folder, spec, [records[index] for index in row_indices])
