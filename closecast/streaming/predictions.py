"""Streaming jobs that serve the latest predictions and score each prediction once its close price is available."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closecast.functions.numeric import nullify_non_finite, percentage_error
from closecast.functions.sql import with_sql_columns, literal
from closecast.operators.baskets import filter_listed_tickers
from closecast.operators.monitoring import only_scored
from closecast.operators.predictions import PREDICTION_KEY, get_accepted_writes
from closecast.operators.series import closes
from closecast.operators.skew import top_n_per_key
from closecast.settings import DEFAULTS, Settings
from closecast.sources.schemas import (
    DAILY_BARS,
    LATEST_PREDICTIONS,
    LIVE_PERFORMANCE_LOG,
    PREDICTION_WRITES,
    PREDICTIONS,
    TableSpec,
)
from closecast.sources.store import Store
from closecast.sources.tables import KeyedTable, get_distinct_days
from closecast.streaming.sources import (
    arrivals,
    run_until_caught_up,
    changes,
    persisted,
)

# Latest target date first. Ties prefer incoming writes over the stored row, then the most recent write.
_LATEST_FIRST_ORDER = (
    "target_date DESC, write_id IS NULL, logged_at DESC, write_id DESC"
)

_SCORED_TABLES = (PREDICTIONS, DAILY_BARS)


def merge_writes(serving: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Idempotently upsert a micro-batch into the serving table, keeping the latest prediction per ticker."""
    writes = get_accepted_writes(batch)
    serving.upsert(
        top_n_per_key(
            filter_listed_tickers(serving.read(), writes).unionByName(writes),
            ["ticker"],
            _LATEST_FIRST_ORDER,
        )
    )


def stream_latest_predictions(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    max_files_per_batch: int = 1000,
) -> DataFrame:
    """Maintain the dashboard's table of the latest prediction per ticker from a stream of writes."""
    store = Store(spark, input_dir, store_dir)
    serving = store.table(LATEST_PREDICTIONS)
    writes = arrivals(store, PREDICTION_WRITES, max_files_per_batch)
    if not serving.exists():
        serving.replace(
            top_n_per_key(
                with_sql_columns(store.read(PREDICTIONS), write_id="bigint(NULL)"),
                ["ticker"],
                _LATEST_FIRST_ORDER,
            )
        )
    run_until_caught_up(
        store,
        "latest_predictions",
        writes.writeStream.foreachBatch(partial(merge_writes, serving)),
    )
    return serving.read()


def merge_late_files(store: Store, spec: TableSpec, batch: DataFrame) -> None:
    """Insert rows from input files that arrived after the table was imported. Rows written by jobs take precedence."""
    if store.holds(spec):
        input_rows = batch.filter(f"version = 0 AND {spec.name} IS NOT NULL").select(
            f"{spec.name}.*"
        )
        if days := get_distinct_days(input_rows, spec.dated_by):
            unmatched_rows = input_rows.join(
                store.read(spec, days), list(spec.key), "left_anti"
            )
            with persisted(unmatched_rows.dropDuplicates(list(spec.key))) as late_rows:
                if not late_rows.isEmpty():
                    store.table(spec).upsert(late_rows)


def settle(store: Store, mape_max: float, touched: DataFrame, batch_id: int) -> None:
    """Score and log the current predictions for the keys in ``touched``. Those without a close are logged unscored."""
    for spec in _SCORED_TABLES:
        merge_late_files(store, spec, touched)
    join_keys = list(PREDICTION_KEY)
    stored_predictions = store.read(
        PREDICTIONS, get_distinct_days(touched, "target_date")
    )
    with persisted(
        nullify_non_finite(
            stored_predictions.join(touched, join_keys, "left_semi"), "predicted_price"
        )
    ) as predictions:
        actuals = closes(
            store.read(DAILY_BARS, get_distinct_days(predictions, "target_date"))
        )
        joined = predictions.join(
            actuals.toDF("ticker", "target_date", "actual_price"), join_keys, "left"
        )
        mae = "abs(predicted_price - actual_price)"
        mape = percentage_error("predicted_price", "actual_price")
        log_entries = with_sql_columns(
            joined, mae=mae, mape=mape, alert=f"({mape} > {literal(mape_max)}) IS TRUE"
        )
        store.table(LIVE_PERFORMANCE_LOG).upsert(log_entries)


def stream_prediction_scoring(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each prediction when its close price arrives, flag large errors, and log it exactly once.

    Both tables are read as change streams, including writes by other jobs. Each new row is joined to its match in the
    stored table, so there is no watermark: late closes are never dropped, and corrections are rescored. Input files
    that arrive after their table was imported into the store are merged first, so the log always equals
    ``prediction_scoring`` on the same store.
    """
    store = Store(spark, input_dir, store_dir)
    prediction_changes, bar_changes = (
        changes(store, spec).selectExpr(
            f"{spec.dated_by} AS target_date",
            "ticker",
            "version",
            f"struct({', '.join(spec.columns)}) AS {spec.name}",
        )
        for spec in _SCORED_TABLES
    )
    all_changes = prediction_changes.unionByName(bar_changes, allowMissingColumns=True)
    run_until_caught_up(
        store,
        "prediction_scoring",
        all_changes.writeStream.foreachBatch(partial(settle, store, settings.mape_max)),
    )
    return only_scored(store.table(LIVE_PERFORMANCE_LOG).read())
