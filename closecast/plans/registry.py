"""Model registry queries and model promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closecast.functions.sql import with_sql_columns
from closecast.operators import registry
from closecast.runtime import run_in_parallel, materialize
from closecast.settings import DEFAULTS, Settings
from closecast.sources.schemas import (
    DATASET_RUNS,
    MODEL_RUNS,
    MODEL_VERSIONS,
    WATCHLIST,
)
from closecast.sources.store import Store


def trace_lineage(store: Store) -> DataFrame:
    return registry.lineage(
        *map(store.read, (WATCHLIST, MODEL_VERSIONS, MODEL_RUNS, DATASET_RUNS))
    )


def promote_versions(store: Store, decisions: DataFrame, report_name: str) -> DataFrame:
    """Promote the winning versions to production and return the decisions with a ``new_version`` column."""
    versions = store.table(MODEL_VERSIONS).read()
    resolved_decisions = materialize(
        with_sql_columns(
            registry.with_winning_version(decisions, versions),
            new_version="coalesce(won_version, live_version)",
        )
    )
    unregistered = resolved_decisions.filter("promote AND won_version IS NULL")
    run_in_parallel(
        store.spark,
        lambda: store.table(MODEL_VERSIONS).upsert(
            registry.compute_alias_changes(versions, resolved_decisions)
        ),
        lambda: store.report(
            report_name,
            with_sql_columns(unregistered, finding="'winner_without_version'"),
        ),
    )
    return resolved_decisions


def model_promotion(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Move the Production alias to each basket's latest run if it outperforms the live model.

    ``settings`` specifies the metric (test MAPE by default) and whether higher is better. A winning run
    with no registered version cannot be promoted and is reported as a finding.
    """
    store = Store(spark, input_dir, store_dir)
    runs = store.read(MODEL_RUNS)
    metric = settings.promotion_metric
    incumbents = registry.incumbents(runs, store.read(MODEL_VERSIONS), metric)
    decisions = registry.evaluate_challengers(
        registry.get_latest_runs(runs), incumbents, metric, settings.higher_is_better
    )
    return promote_versions(
        store, decisions, f"promotion-{settings.run_id}"
    ).selectExpr(
        "basket_id",
        "candidate_run_id",
        "candidate_score AS candidate_mape",
        "live_score AS production_mape",
        "promote",
        "live_version AS old_version",
        "new_version",
    )


def production_lineage(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Trace each basket's live model from alias to version, run and dataset, including its tickers and features."""
    return trace_lineage(Store(spark, input_dir, store_dir))


def latest_dataset_run(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the metadata of each basket's latest dataset and the number of current members it does not cover."""
    store = Store(spark, input_dir, store_dir)
    return registry.compute_dataset_coverage(
        store.read(DATASET_RUNS), store.read(WATCHLIST)
    )


def best_params_catalog(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each dataset's tuned hyperparameters, parsed and validated the same way as in training."""
    datasets = Store(spark, input_dir, store_dir).read(DATASET_RUNS)
    return registry.parse_saved_settings(datasets).drop("basket_id", "processed_at")


def best_epoch(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the epoch (1-based) whose weights should be kept, based on each run's metric log."""
    return registry.select_best_epochs(
        Store(spark, input_dir, store_dir).read(MODEL_RUNS)
    )
