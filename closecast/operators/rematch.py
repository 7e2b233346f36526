"""Evaluate a live model and its challenger on the same test samples.

Logged test errors come from different time periods, and intraday market moves vary more between periods than errors
do between models. The live model is therefore rescored on the challenger's test set, using its own scalers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from closecast.columns import FEATURE_COLUMNS
from closecast.functions.numeric import percentage_error
from closecast.functions.sql import array_of, with_sql_columns, to_aliased_columns
from closecast.operators import model_inputs, scoring
from closecast.operators.training_sets import MEMBER_KEY
from closecast.runtime import materialize

_SAMPLE_KEY = [*MEMBER_KEY, "step_no"]


def forecasts_on(
    steps: DataFrame,
    lineage: DataFrame,
    scaler_ranges: DataFrame,
    weights: DataFrame,
    length: int,
) -> DataFrame:
    """Return the registered models' forecasts for every window of ``length`` steps in an unscaled dataset.

    Each model uses the ticker order, features and scalers it was trained with. A model produces no rows if a scaler
    is missing or if one of its tickers is not in the dataset.
    """
    models = model_inputs.live_models(lineage)
    ticker_scalers = model_inputs.with_scalers(
        model_inputs.model_tickers(models), scaler_ranges
    )
    valid_tickers = ticker_scalers.filter(
        "target_range IS NOT NULL AND forall(scalers, scaler -> scaler.position >= 0)"
    )
    members = materialize(
        valid_tickers.join(
            steps.select(*MEMBER_KEY).distinct(), list(MEMBER_KEY), "left_semi"
        )
    )
    ticker_counts = members.groupBy("basket_id").agg(
        *to_aliased_columns(n_tickers="int(count(*))")
    )
    complete_models = models.join(ticker_counts, ticker_counts.columns, "left_semi")
    features = with_sql_columns(
        steps.drop("ticker_idx"), values=array_of(FEATURE_COLUMNS)
    )
    inputs = model_inputs.scale(features.join(members, list(MEMBER_KEY)))
    return model_inputs.to_prices(
        scoring.score(complete_models, weights, inputs, length), members
    )


def compare_models(candidates: DataFrame, incumbents: DataFrame) -> DataFrame:
    """Compute both models' MAPE on the candidate's samples, averaged per member and then per basket.

    A model's MAPE is null unless it forecasts every sample. A candidate with a non-null MAPE is ``promoted`` if the
    incumbent's is null or strictly higher.
    """
    incumbent_forecasts = incumbents.selectExpr(
        *_SAMPLE_KEY, "predicted_price AS incumbent_price"
    )
    error_exprs = {
        "candidate_mape": percentage_error("predicted_price", "actual_price"),
        "incumbent_mape": percentage_error("incumbent_price", "actual_price"),
    }
    mean_exprs = {
        name: f"IF(count({name}) = count(*), avg({name}), NULL)" for name in error_exprs
    }
    sample_errors = with_sql_columns(
        candidates.join(incumbent_forecasts, _SAMPLE_KEY, "left"), **error_exprs
    )
    member_errors = sample_errors.groupBy(*MEMBER_KEY).agg(
        *to_aliased_columns(n_compared="count(*)", **mean_exprs)
    )
    basket_errors = member_errors.groupBy("basket_id").agg(
        *to_aliased_columns(n_compared="sum(n_compared)", **mean_exprs)
    )
    return with_sql_columns(
        basket_errors,
        promoted="(candidate_mape < coalesce(incumbent_mape, double('inf'))) IS TRUE",
    )
