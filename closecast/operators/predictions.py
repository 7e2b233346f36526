"""Upsert writes into the predictions table and publish predictions as documents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from closecast.functions.numeric import finite_or_null
from closecast.functions.sql import with_sql_columns, literal, to_aliased_columns
from closecast.operators.skew import top_n_per_key

PREDICTION_KEY = ("target_date", "ticker")

# The run ID reported for a group of predictions: the smallest one that is neither null nor empty.
CHOSEN_RUN_EXPR = "min(nullif(model_run_id, ''))"

_HAS_KEY = "target_date IS NOT NULL AND ticker IS NOT NULL"


def filter_date_range(
    predictions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the predictions with a target date between ``start_date`` and ``end_date``, inclusive."""
    return predictions.filter(
        f"target_date BETWEEN {literal(start_date)} AND {literal(end_date)}"
    )


def get_accepted_writes(writes: DataFrame) -> DataFrame:
    return writes.filter(_HAS_KEY)


def get_rejected_writes(writes: DataFrame) -> DataFrame:
    """Return the writes with a null target date or ticker, deduplicated by ``write_id``."""
    return top_n_per_key(writes.filter(f"NOT ({_HAS_KEY})"), ["write_id"], "logged_at")


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest accepted write for each target date and ticker."""
    return top_n_per_key(
        get_accepted_writes(writes), PREDICTION_KEY, "logged_at DESC, write_id DESC"
    )


def merge_writes(predictions: DataFrame, latest_writes: DataFrame) -> DataFrame:
    """Return ``predictions`` with ``latest_writes`` upserted by target date and ticker."""
    return predictions.join(
        latest_writes, list(PREDICTION_KEY), "left_anti"
    ).unionByName(latest_writes.drop("write_id"))


def documents(basket_predictions: DataFrame) -> DataFrame:
    """Build one document per basket and target date, with the date, predicted prices by ticker and model run ID."""
    prices = f"map_from_entries(sort_array(collect_list(struct(ticker, {finite_or_null('predicted_price')}))))"
    grouped = basket_predictions.groupBy("basket_id", "target_date").agg(
        *to_aliased_columns(predictions=prices, model_run_id=CHOSEN_RUN_EXPR)
    )
    return with_sql_columns(grouped, date="string(target_date)")
