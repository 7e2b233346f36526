"""Schema and key definitions for all tables."""

from __future__ import annotations

from dataclasses import dataclass

from closecast.columns import BAR_KEY, BAR_VALUE_COLUMNS, FEATURE_COLUMNS


@dataclass(frozen=True)
class TableSpec:
    """A table's columns with their Spark types, its key and its file layout.

    Tables that grow over time set ``dated_by`` to one of their key columns. They are partitioned by month and sorted
    by ticker within each partition, so jobs that read a few days can skip the rest. Tables with one row per ticker and
    day can also set ``indexed`` to bucket their files by ticker. A ``wide`` table is too expensive to shuffle by
    month, so each task writes its own files for every month, using stronger compression.
    """

    name: str
    key: tuple[str, ...]
    columns: dict[str, str]
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    dated_by: str | None = None
    indexed: bool = False
    wide: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


_BAR_KEY_COLUMNS = {"ticker": "string", "bar_date": "date"}
_BAR_VALUE_COLUMNS = dict.fromkeys(BAR_VALUE_COLUMNS, "double")
_FEATURE_COLUMNS = dict.fromkeys(FEATURE_COLUMNS, "double")
_MEMBER_COLUMNS = {"basket_id": "bigint", "ticker": "string"}
_STEP_COLUMNS = _MEMBER_COLUMNS | {
    "ticker_idx": "int",
    "step_no": "int",
    "bar_date": "date",
}
_STEP_KEY = ("basket_id", "ticker", "step_no")

# Raw input feeds. Rows with the same key are exact duplicates.

TRADE_TICKS = TableSpec(
    "trade_ticks",
    key=("tick_id",),
    columns={
        "tick_id": "bigint",
        "ticker": "string",
        "traded_at": "timestamp_ntz",
        "price": "double",
        "quantity": "bigint",
        "received_at": "timestamp_ntz",
    },
)
BAR_FEED = TableSpec(
    "bar_feed",
    key=("feed_id",),
    columns={
        "feed_id": "bigint",
        "ticker": "string",
        "bar_time": "string",
        **dict.fromkeys(BAR_VALUE_COLUMNS, "string"),
        "fetched_at": "timestamp_ntz",
    },
)
_PREDICTION_COLUMNS = {
    "target_date": "date",
    "ticker": "string",
    "predicted_price": "double",
    "model_run_id": "string",
    "logged_at": "timestamp_ntz",
}
PREDICTION_WRITES = TableSpec(
    "prediction_writes",
    key=("write_id",),
    columns={"write_id": "bigint", **_PREDICTION_COLUMNS},
)

# Core tables.

WATCHLIST = TableSpec(
    "watchlist",
    key=("basket_id", "list_pos"),
    columns={"basket_id": "bigint", "list_pos": "int", "ticker": "string"},
)
DAILY_BARS = TableSpec(
    "daily_bars",
    key=BAR_KEY,
    columns={
        "bar_id": "bigint",
        **_BAR_KEY_COLUMNS,
        **_BAR_VALUE_COLUMNS,
        "fetched_at": "timestamp_ntz",
    },
    dated_by="bar_date",
    indexed=True,
)
PREDICTIONS = TableSpec(
    "predictions",
    key=("target_date", "ticker"),
    columns=_PREDICTION_COLUMNS,
    dated_by="target_date",
    indexed=True,
)

# Model registry.

DATASET_RUNS = TableSpec(
    "dataset_runs",
    key=("dataset_run_id",),
    columns={
        "dataset_run_id": "string",
        "basket_id": "bigint",
        "feature_columns_json": "string",
        "tickers_json": "string",
        "scaler_tickers": "array<string>",
        "best_params_json": "string",
        "processed_at": "timestamp_ntz",
    },
)
SCALER_RANGES = TableSpec(
    "scaler_ranges",
    key=("dataset_run_id", "ticker", "feature"),
    columns={
        "dataset_run_id": "string",
        "ticker": "string",
        "feature": "string",
        "data_min": "double",
        "data_max": "double",
    },
)
MODEL_RUNS = TableSpec(
    "model_runs",
    key=("model_run_id",),
    columns={
        "model_run_id": "string",
        "basket_id": "bigint",
        "dataset_run_id": "string",
        "model_type": "string",
        "run_status": "string",
        "started_at": "timestamp_ntz",
        "metrics": "array<struct<metric:string,epoch_no:int,score:double>>",
    },
)
MODEL_VERSIONS = TableSpec(
    "model_versions",
    key=("basket_id", "version_no"),
    columns={
        "basket_id": "bigint",
        "version_no": "string",
        "model_run_id": "string",
        "alias_name": "string",
        "created_at": "timestamp_ntz",
    },
)
MODEL_WEIGHTS = TableSpec(
    "model_weights",
    key=("model_run_id", "tensor_name"),
    columns={
        "model_run_id": "string",
        "tensor_name": "string",
        "dims": "array<int>",
        "weights": "array<float>",
    },
)
HOLDOUT_OUTPUTS = TableSpec(
    "holdout_outputs",
    key=("model_run_id", "ticker", "sample_no"),
    columns={
        "model_run_id": "string",
        "ticker": "string",
        "sample_no": "int",
        "predicted_scaled": "double",
        "target_scaled": "double",
    },
)
CANDIDATES = TableSpec(
    "candidates",
    key=("basket_id",),
    columns=MODEL_RUNS.columns | {"params_json": "string"},
)
MODEL_SETTINGS = TableSpec(
    "model_settings",
    key=("model_run_id",),
    columns={
        "model_run_id": "string",
        "params_json": "string",
        "interval_minutes": "int",
    },
)

# Ingestion.

ACCEPTED_BARS = TableSpec(
    "accepted_bars",
    key=("feed_id",),
    columns={
        "feed_id": "bigint",
        **_BAR_KEY_COLUMNS,
        **_BAR_VALUE_COLUMNS,
        "fetched_at": "timestamp_ntz",
    },
)
FEED_QUARANTINE = TableSpec(
    "feed_quarantine",
    key=("feed_id",),
    columns={**BAR_FEED.columns, "reject_reason": "string"},
)
WRITE_QUARANTINE = TableSpec(
    "write_quarantine", key=("write_id",), columns=PREDICTION_WRITES.columns
)
ADDED_BARS = TableSpec(
    "added_bars",
    key=BAR_KEY,
    columns={**_BAR_KEY_COLUMNS, **_BAR_VALUE_COLUMNS, "fetch_mode": "string"},
)
BAR_DELIVERIES = TableSpec(
    "bar_deliveries",
    key=BAR_KEY,
    columns={**_BAR_KEY_COLUMNS, "fetched_at": "timestamp_ntz", "feed_id": "bigint"},
    dated_by="bar_date",
)
HIGH_WATER_MARKS = TableSpec(
    "high_water_marks",
    key=BAR_KEY,
    columns={**_BAR_KEY_COLUMNS, "n_bars": "bigint", "is_newest": "boolean"},
)
HOURLY_BARS = TableSpec(
    "hourly_bars",
    key=("ticker", "bar_start"),
    columns={
        "ticker": "string",
        "bar_start": "timestamp_ntz",
        "first_tick": "struct<traded_at:timestamp_ntz,tick_id:bigint,price:double>",
        "last_tick": "struct<traded_at:timestamp_ntz,tick_id:bigint,price:double>",
        "high_price": "double",
        "low_price": "double",
        "volume": "bigint",
        "n_ticks": "bigint",
        "batch_id": "bigint",
    },
    dated_by="bar_start",
)


def closed_bars_table(minutes: int) -> TableSpec:
    """Return the table spec for closed bars of one interval, appended to by a stream and read as plain Parquet."""
    price_cols = dict.fromkeys(BAR_VALUE_COLUMNS[:4], "double")
    volume_cols = {"volume": "bigint", "n_ticks": "bigint"}
    columns = {
        "ticker": "string",
        "bar_start": "timestamp_ntz",
        **price_cols,
        **volume_cols,
        "bar_date": "date",
    }
    return TableSpec(
        f"closed_bars_{minutes}min",
        ("ticker", "bar_start"),
        columns,
        partition_by=("bar_date",),
    )


# Features and training data.

INDICATOR_TABLE = TableSpec(
    "indicators",
    key=BAR_KEY,
    columns=_BAR_KEY_COLUMNS | _FEATURE_COLUMNS,
    dated_by="bar_date",
    wide=True,
)
CURRENT_INDICATORS = TableSpec(
    "current_indicators",
    key=("ticker",),
    columns={
        "ticker": "string",
        "n_bars": "bigint",
        "last_date": "date",
        **dict.fromkeys(
            ("ema_50", "ema_200", "macd", "rsi", "atr", "obv", "psar"), "double"
        ),
    },
)
INDICATOR_STATES = TableSpec(
    "indicator_states",
    key=("ticker",),
    columns={
        "ticker": "string",
        "n_bars": "bigint",
        "last_date": "date",
        **_FEATURE_COLUMNS,
        "settled": "struct<n_bars:bigint,last_date:date,trackers:array<double>>",
        "recent": f"array<struct<bar_date:date,{','.join(f'{name}:double' for name in BAR_VALUE_COLUMNS)}>>",
    },
)
INDICATOR_RUNS = TableSpec(
    "indicator_runs", key=BAR_KEY, columns=INDICATOR_TABLE.columns
)
KEPT_FEATURES = TableSpec(
    "kept_features",
    key=("basket_id",),
    columns={"basket_id": "bigint", "features": "array<string>"},
)
PRUNED_FEATURES = TableSpec(
    "pruned_features",
    key=("basket_id", *BAR_KEY),
    columns={**_MEMBER_COLUMNS, "bar_date": "date", "feature_values": "array<double>"},
)
PROCESSED_FEATURES = TableSpec(
    "processed_features",
    key=_STEP_KEY,
    columns={**_STEP_COLUMNS, "n_steps": "int", **_FEATURE_COLUMNS, "target": "double"},
)
DATASET_LISTS = TableSpec(
    "dataset_lists",
    key=("basket_id",),
    columns={
        "basket_id": "bigint",
        "feature_columns_json": "string",
        "tickers_json": "string",
        "processed_at": "timestamp_ntz",
    },
)
INTRADAY_FEATURES = TableSpec(
    "intraday_features",
    key=_STEP_KEY,
    columns={
        **_MEMBER_COLUMNS,
        "bar_start": "timestamp_ntz",
        "ticker_idx": "int",
        "step_no": "int",
        "n_steps": "int",
        **_FEATURE_COLUMNS,
        "target": "double",
    },
)
INTRADAY_LISTS = TableSpec(
    "intraday_lists", key=DATASET_LISTS.key, columns=DATASET_LISTS.columns
)
SCALERS = TableSpec(
    "scalers",
    key=("basket_id", "ticker"),
    columns={
        **_MEMBER_COLUMNS,
        "ticker_idx": "int",
        "n_features": "int",
        "feature_mins": "array<double>",
        "feature_maxs": "array<double>",
        "target_min": "double",
        "target_max": "double",
    },
)
SCALED_SETS = TableSpec(
    "scaled_sets",
    key=("set_name", *_STEP_KEY),
    columns={
        **_STEP_COLUMNS,
        **_FEATURE_COLUMNS,
        **dict.fromkeys(
            ("target", "target_price", "target_low", "target_span", "last_close"),
            "double",
        ),
        "varied": "bigint",
        **dict.fromkeys(("range_mins", "range_maxs"), "array<double>"),
        "set_name": "string",
    },
    partition_by=("set_name",),
)
TUNING_RESULTS = TableSpec(
    "tuning_results",
    key=("basket_id", "trial_no"),
    columns={
        "basket_id": "bigint",
        "trial_no": "int",
        "scored_on": "string",
        "n_scored": "bigint",
        "params_json": "string",
        "loss": "double",
        "is_best": "boolean",
    },
)
BEST_SETTINGS = TableSpec(
    "best_settings",
    key=("basket_id",),
    columns={"basket_id": "bigint", "settings": "variant"},
    file_format="json",
)
POOLED_TRIALS = TableSpec(
    "pooled_trials",
    key=("trial_no",),
    columns={
        "trial_no": "int",
        "model_type": "string",
        "params_json": "string",
        "n_inputs": "int",
        "loss": "double",
        "is_best": "boolean",
    },
)
POOLED_SETTINGS = TableSpec(
    "pooled_settings",
    key=("dataset_run_id",),
    columns={"dataset_run_id": "string", "params_json": "string"},
)
BOOSTING_ROUNDS = TableSpec(
    "boosting_rounds",
    key=("round_no",),
    columns={
        "round_no": "int",
        "n_train": "bigint",
        "n_test": "bigint",
        **dict.fromkeys(("train_loss", "test_loss", "baseline_loss"), "double"),
        "is_best": "boolean",
        "params_json": "string",
    },
)
SEQUENCE_MODELS = TableSpec(
    "sequence_models",
    key=("epoch_no",),
    columns={"epoch_no": "int", "bias": "double", "weights": "array<double>"},
)

# Prediction and monitoring.

MODEL_INPUTS = TableSpec(
    "model_inputs", key=_STEP_KEY, columns={**_STEP_COLUMNS, "inputs": "array<double>"}
)
INPUT_VALUES = TableSpec(
    "model_input_values",
    key=(*_STEP_KEY, "feature"),
    columns={
        **_STEP_COLUMNS,
        "feature": "string",
        "feature_idx": "int",
        "scaled_value": "double",
    },
)
FORECASTS = TableSpec(
    "forecasts",
    key=("basket_id", "ticker"),
    columns={
        **_MEMBER_COLUMNS,
        "target_date": "date",
        "predicted_price": "double",
        "model_run_id": "string",
    },
)
_DOCUMENT_COLUMNS = {
    "basket_id": "bigint",
    "date": "string",
    "predictions": "map<string,double>",
    "model_run_id": "string",
}
LATEST_DOCUMENTS = TableSpec(
    "latest_documents",
    key=("basket_id",),
    columns=_DOCUMENT_COLUMNS,
    file_format="json",
)
DOCUMENT_HISTORY = TableSpec(
    "document_history",
    key=("basket_id", "target_date"),
    columns={**_DOCUMENT_COLUMNS, "target_date": "date"},
    dated_by="target_date",
    file_format="json",
)
LATEST_PREDICTIONS = TableSpec(
    "latest_predictions",
    key=("ticker",),
    columns={"ticker": "string", **_PREDICTION_COLUMNS, "write_id": "bigint"},
)
_SCORE_COLUMNS = {
    "target_date": "date",
    "ticker": "string",
    "model_run_id": "string",
    "actual_price": "double",
    "predicted_price": "double",
    "mae": "double",
}
PERFORMANCE_LOG = TableSpec(
    "performance_log",
    key=("target_date", "ticker", "model_run_id", "unattributed_pass"),
    columns={
        **_SCORE_COLUMNS,
        "rmse": "double",
        "mape": "double",
        "direction_accuracy": "double",
        "pass_no": "int",
        "unattributed_pass": "int",
    },
    dated_by="target_date",
)
LIVE_PERFORMANCE_LOG = TableSpec(
    "live_performance_log",
    key=("target_date", "ticker"),
    columns={**_SCORE_COLUMNS, "mape": "double", "alert": "boolean"},
    dated_by="target_date",
)
MONITORING_DECISIONS = TableSpec(
    "monitoring_decisions",
    key=("basket_id",),
    columns={
        "basket_id": "bigint",
        "n_predicted": "bigint",
        "n_scored": "bigint",
        "worst_mape": "double",
        "n_breaches": "bigint",
        "retrain": "boolean",
        "model_run_id": "string",
    },
)
_INTRADAY_MODEL_COLUMNS = {
    "interval_minutes": "int",
    "basket_id": "bigint",
    "model_run_id": "string",
}
INTRADAY_FORECASTS = TableSpec(
    "intraday_forecasts",
    key=(*_INTRADAY_MODEL_COLUMNS, "ticker", "last_start"),
    columns={
        **_INTRADAY_MODEL_COLUMNS,
        "ticker": "string",
        "last_start": "timestamp_ntz",
        "last_close": "double",
        "predicted_price": "double",
    },
    dated_by="last_start",
)
INTRADAY_PERFORMANCE_LOG = TableSpec(
    "intraday_performance_log",
    key=INTRADAY_FORECASTS.key,
    columns={
        **INTRADAY_FORECASTS.columns,
        "actual_start": "timestamp_ntz",
        **dict.fromkeys(
            ("actual_price", "mae", "mape", "direction_accuracy"), "double"
        ),
    },
    dated_by="last_start",
)
INTRADAY_DECISIONS = TableSpec(
    "intraday_decisions",
    key=tuple(_INTRADAY_MODEL_COLUMNS),
    columns={
        **_INTRADAY_MODEL_COLUMNS,
        "n_predicted": "bigint",
        "n_scored": "bigint",
        "worst_mape": "double",
        "worst_direction_accuracy": "double",
        "n_breaches": "bigint",
        "retrain": "boolean",
    },
)
INTRADAY_PROMOTIONS = TableSpec(
    "intraday_promotions",
    key=("interval_minutes", "basket_id"),
    columns={
        "interval_minutes": "int",
        "basket_id": "bigint",
        "trained": "boolean",
        "n_compared": "bigint",
        "candidate_mape": "double",
        "incumbent_mape": "double",
        "promoted": "boolean",
        "old_version": "int",
        "new_version": "int",
    },
)
RETRAIN_REQUESTS = TableSpec(
    "retrain_requests",
    key=("basket_id",),
    columns={"basket_id": "bigint", "n_breaches": "bigint"},
)
INCUMBENTS = TableSpec(
    "incumbents",
    key=("basket_id",),
    columns={"basket_id": "bigint", "live_version": "int", "live_score": "double"},
)
AUDIT_FIGURES = TableSpec(
    "audit_figures",
    key=("table_name", "column_name"),
    columns={
        "table_name": "string",
        "column_name": "string",
        "n_rows": "bigint",
        "n_null": "bigint",
        "min_value": "double",
        "max_value": "double",
    },
)

# Items a job skipped or flagged, and why. Basket-level findings have a null ticker; ticker-level ones a null basket_id.
FINDINGS = TableSpec(
    "findings",
    key=("basket_id", "ticker", "finding"),
    columns={**_MEMBER_COLUMNS, "finding": "string"},
)

# System-of-record tables, which must be retained because they cannot be rebuilt from other data.
RECORD_TABLES = (
    DAILY_BARS,
    PREDICTIONS,
    DATASET_RUNS,
    SCALER_RANGES,
    MODEL_RUNS,
    MODEL_VERSIONS,
    MODEL_WEIGHTS,
)
PUBLISHED_TABLES = (LATEST_DOCUMENTS, DOCUMENT_HISTORY)


def get_declared_tables() -> list[TableSpec]:
    return [spec for spec in globals().values() if isinstance(spec, TableSpec)]
