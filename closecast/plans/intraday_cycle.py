"""Intraday model retraining pipeline, built from idempotent stages like the pipelines in ``workflows``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from closecast.functions.sql import with_sql_columns
from closecast.operators import registry, rematch, ticks
from closecast.operators.training_sets import Split
from closecast.plans.datasets import Dataset, get_interval_run_id
from closecast.plans.intraday import build_from_trades
from closecast.plans.intraday_serving import LOOK_BACK_DAYS, get_lookback_start
from closecast.plans.training import Training
from closecast.runtime import materialize, releasing_scratch
from closecast.settings import DEFAULTS, Settings
from closecast.sources.schemas import (
    DATASET_RUNS,
    INCUMBENTS,
    INTRADAY_DECISIONS,
    INTRADAY_PROMOTIONS,
    MODEL_RUNS,
    MODEL_VERSIONS,
    MODEL_WEIGHTS,
    SCALER_RANGES,
    TRADE_TICKS,
    WATCHLIST,
)
from closecast.sources.store import Store
from closecast.sources.tables import create_empty_df


class _RetrainingCycle:
    """A retraining run for one bar interval. Stages exchange data through the store."""

    def __init__(self, store: Store, settings: Settings, minutes: int):
        self.store = store
        self.settings = settings
        self.minutes = minutes
        self.run_id = get_interval_run_id(settings, minutes)

    @releasing_scratch()
    def run(self, since: date, requested_by: str | None) -> DataFrame:
        store = self.store
        settings = self.settings
        run_name = f"retraining-{self.run_id}"
        requested_baskets = self._requests(requested_by)
        store.claim(run_name, settings, since, requested_by)
        run_stage = partial(store.once, run_name)

        run_stage(
            "note_incumbents",
            lambda: store.runs(INCUMBENTS).write(self.run_id, requested_baskets),
        )
        incumbents = store.runs(INCUMBENTS).read(self.run_id)
        if incumbents.isEmpty():
            return create_empty_df(INTRADAY_PROMOTIONS, store.spark)
        # Pin the alias first; otherwise a candidate would be served as soon as it is registered.
        run_stage(
            "pin_incumbents",
            lambda: self._move_alias(
                with_sql_columns(incumbents, new_version="live_version")
            ),
        )

        watchlist = store.read(WATCHLIST).join(incumbents, "basket_id", "left_semi")
        trades = ticks.of_finished_bars(
            store.read(TRADE_TICKS), self.minutes, since, settings.run_time
        )
        run_stage(
            "build_dataset",
            lambda: build_from_trades(store, settings, self.minutes, watchlist, trades),
        )
        run_stage(
            "build_training_sets",
            lambda: Dataset(store, self.run_id).build_sets(Split.of(settings)),
        )

        training = Training(store, settings, self.run_id)
        run_stage("tune", training.tune)
        run_stage(
            "train_and_compare", lambda: self._train_and_compare(training, incumbents)
        )
        decisions = store.runs(INTRADAY_PROMOTIONS).read(self.run_id)
        run_stage("promote", lambda: self._move_alias(decisions))
        return decisions

    def _lineage(self) -> DataFrame:
        registry_tables = (
            self.store.table(spec).read()
            for spec in (MODEL_VERSIONS, MODEL_RUNS, DATASET_RUNS)
        )
        return registry.get_interval_lineage(
            self.store.read(WATCHLIST), *registry_tables, self.minutes
        )

    def _requests(self, requested_by: str | None) -> DataFrame:
        """Return the baskets to retrain and their live versions, ignoring requests for superseded models."""
        baskets = with_sql_columns(self._lineage(), live_score="double(NULL)")
        if not requested_by:
            return baskets
        decisions = self.store.runs(INTRADAY_DECISIONS).read(requested_by)
        return baskets.join(
            decisions.filter("retrain"), ["basket_id", "model_run_id"], "left_semi"
        )

    def _move_alias(self, targets: DataFrame) -> None:
        versions = self.store.table(MODEL_VERSIONS)
        versions.upsert(
            registry.compute_alias_changes(
                versions.read(), targets, registry.get_interval_alias(self.minutes)
            )
        )

    def _train_and_compare(self, training: Training, incumbents: DataFrame) -> None:
        store, split = self.store, Split.of(self.settings)
        runs, forecasts = training.register(training.fit())
        versions = registry.parse_version_numbers(store.read(MODEL_VERSIONS))
        candidates = versions.join(
            runs, ["basket_id", "model_run_id"], "left_semi"
        ).select("basket_id", "version")

        lineage = materialize(
            self._lineage().join(incumbents, ["basket_id", "live_version"], "left_semi")
        )
        test_steps = training.dataset.steps().filter(f"step_no >= {split.train_steps}")
        artifacts = map(store.read, (SCALER_RANGES, MODEL_WEIGHTS))
        scores = rematch.compare_models(
            forecasts,
            rematch.forecasts_on(
                test_steps, lineage, *artifacts, split.sequence_length
            ),
        )
        # A basket's first version is promoted even if it has no test samples.
        promoted_expr = (
            "promoted IS TRUE OR (live_version IS NULL AND version IS NOT NULL)"
        )
        decisions = with_sql_columns(
            incumbents.join(candidates, "basket_id", "left").join(
                scores, "basket_id", "left"
            ),
            interval_minutes=str(self.minutes),
            trained="version IS NOT NULL",
            n_compared="coalesce(n_compared, 0)",
            promoted=promoted_expr,
            old_version="live_version",
            new_version=f"IF({promoted_expr}, version, live_version)",
        )
        store.runs(INTRADAY_PROMOTIONS).write(self.run_id, decisions)


def intraday_retraining(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    intervals: Sequence[int] = (1, 5),
    days: int = LOOK_BACK_DAYS,
    requested_by: str | None = None,
) -> DataFrame:
    """Train models on intraday bars and promote those that outperform the live models on the same samples.

    The job reads the last ``days`` days of trades, as of the configured date and start time. Each interval has its own
    alias, such as ``Production@5min``, which is reassigned only after the comparison. ``requested_by`` is the ID of an
    intraday monitoring run and limits the job to baskets whose live model that run flagged for retraining.

    Returns one row per interval and selected basket; a basket that cannot be trained keeps its current version. An
    interrupted run resumes where it stopped without registering duplicates.
    """
    store = Store(spark, input_dir, store_dir)
    since = get_lookback_start(settings, days)
    bar_intervals = sorted(set(map(ticks.checked_interval, intervals)))
    # Run the intervals sequentially because the registry supports only one writer at a time.
    return reduce(
        DataFrame.union,
        (
            _RetrainingCycle(store, settings, minutes).run(since, requested_by)
            for minutes in bar_intervals
        ),
    )
