"""Build datasets and training sets. Each covers all baskets and is stored under a single run id."""

from __future__ import annotations

import re
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from closecast.columns import BAR_KEY, FEATURE_COLUMNS, TARGET_COLUMN
from closecast.functions.sql import array_of, with_sql_columns, literal
from closecast.operators import training_sets
from closecast.operators.baskets import get_basket_ids
from closecast.operators.dataset import Panel, build_feature_panel, build_ordered_lists
from closecast.operators.skew import broadcast_if_small, top_n_per_key
from closecast.operators.training_sets import Split
from closecast.plans.lookups import NoBarsError
from closecast.runtime import run_in_parallel, releasing_scratch
from closecast.settings import DEFAULTS, Settings
from closecast.sources.runs import RunMetadata
from closecast.sources.schemas import (
    DAILY_BARS,
    DATASET_LISTS,
    INTRADAY_FEATURES,
    INTRADAY_LISTS,
    PROCESSED_FEATURES,
    SCALED_SETS,
    SCALERS,
    WATCHLIST,
)
from closecast.sources.store import Store
from closecast.sources.tables import MissingTableError


def get_interval_run_id(settings: Settings, interval_minutes: int | None) -> str:
    """Return the configured run id, with an interval suffix for intraday bars, e.g. ``20250313_020000-5min``."""
    return (
        f"{settings.run_id}-{interval_minutes}min"
        if interval_minutes
        else settings.run_id
    )


class Dataset:
    """A stored dataset of daily or intraday bars and the training sets derived from it."""

    def __init__(self, store: Store, run_id: str):
        interval_match = re.search(r"-(\d+)min$", run_id)
        self.store = store
        self.run_id = run_id
        self.minutes = int(interval_match[1]) if interval_match else None
        self._steps = store.runs(
            INTRADAY_FEATURES if interval_match else PROCESSED_FEATURES
        )
        self._lists = store.runs(INTRADAY_LISTS if interval_match else DATASET_LISTS)

    def steps(self) -> DataFrame:
        steps = self._steps.read_in_lots(self.run_id)
        return (
            with_sql_columns(steps, bar_date="date(bar_start)")
            if self.minutes
            else steps
        )

    def lists(self) -> DataFrame:
        return self._lists.read(self.run_id)

    def build_sets(self, split: Split) -> DataFrame:
        """Write the scalers and scaled sets, overwriting any existing ones for this dataset."""
        store = self.store
        run_id = self.run_id
        steps = self.steps()
        lineage = self._origin(split)
        untrainable_baskets = steps.filter(
            f"step_no = 0 AND ticker_idx = 0 AND NOT ({split.is_trainable})"
        ).select("basket_id")
        scaled_steps, _ = run_in_parallel(
            store.spark,
            lambda: store.runs(SCALED_SETS).write(
                run_id, training_sets.scale_steps(steps, split), lineage
            ),
            lambda: store.report(
                f"training_sets-{run_id}",
                with_sql_columns(untrainable_baskets, finding="'too_short'"),
            ),
        )
        store.runs(SCALERS).write(
            run_id, training_sets.extract_scalers(scaled_steps), lineage
        )
        return scaled_steps

    def ensure_sets(self, split: Split) -> None:
        """Build the training sets unless they already exist for this dataset version and split."""
        if not all(
            self.store.runs(spec).has(self.run_id, self._origin(split))
            for spec in (SCALED_SETS, SCALERS)
        ):
            self.build_sets(split)

    def sets(self, split: Split) -> list[DataFrame]:
        """Read the scaled steps and scalers, rejecting any built for a different split, interval or dataset version."""
        lineage = self._origin(split)
        return [
            self.store.runs(spec).read_in_lots(self.run_id, lineage)
            for spec in (SCALED_SETS, SCALERS)
        ]

    def _origin(self, split: Split) -> RunMetadata:
        return {
            "dataset": self._steps.version(self.run_id),
            "interval_minutes": self.minutes,
            **asdict(split),
        }


def write_dataset(
    store: Store, settings: Settings, panel: Panel, steps: DataFrame
) -> DataFrame:
    """Write a panel's steps, ordered lists and data quality findings under the configured run id."""
    ordered_lists = with_sql_columns(
        build_ordered_lists(panel.members), processed_at=literal(settings.run_time)
    )
    stored_steps, *_ = run_in_parallel(
        store.spark,
        lambda: store.runs(PROCESSED_FEATURES).write(settings.run_id, steps),
        lambda: store.runs(DATASET_LISTS).write(settings.run_id, ordered_lists),
        lambda: store.report(f"dataset-{settings.run_id}", panel.findings()),
    )
    return stored_steps


@releasing_scratch()
def build_dataset(store: Store, settings: Settings, watchlist: DataFrame) -> DataFrame:
    """Compute and write the dataset for the baskets in ``watchlist``."""
    panel = build_feature_panel(watchlist, store.read(DAILY_BARS))
    if panel.tickers.isEmpty():
        raise NoBarsError("no listed ticker has bars")
    return write_dataset(store, settings, panel, panel.steps())


def ensure_dataset(store: Store, settings: Settings) -> str:
    """Return the default dataset's run id: the configured run if stored, else the latest, else a newly built one."""
    datasets = store.runs(PROCESSED_FEATURES)
    if not datasets.has(settings.run_id):
        if run_ids := datasets.run_ids():
            return run_ids[-1]
        build_dataset(store, settings, store.read(WATCHLIST))
    return settings.run_id


def ensure_training_sets(store: Store, settings: Settings) -> str:
    """Return the run id from :func:`ensure_dataset`, building training sets if missing for this version and split."""
    run_id = ensure_dataset(store, settings)
    Dataset(store, run_id).ensure_sets(Split.of(settings))
    return run_id


def feature_dataset_build(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a dense, date-aligned dataset of 35 features and next-close targets from each basket's bars.

    The dataset is stored under the configured run id, overwriting any existing dataset with that id. Tickers without
    bars and baskets without rows are reported as data quality findings.
    """
    store = Store(spark, input_dir, store_dir)
    steps = build_dataset(store, settings, store.read(WATCHLIST))
    return steps.selectExpr(
        "basket_id", *BAR_KEY, "ticker_idx", "step_no", *FEATURE_COLUMNS, TARGET_COLUMN
    )


def newest_dataset_load(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    dataset_run_id: str | None = None,
) -> DataFrame:
    """Read each basket's most recently processed dataset from the store, or the datasets of the given run.

    All rows for a basket come from a single run, even if later runs omitted that basket. Nothing is built: an unknown
    run or a store without datasets raises an error.
    """
    store = Store(spark, input_dir, store_dir)
    datasets = store.runs(PROCESSED_FEATURES)
    dataset_lists = store.runs(DATASET_LISTS)
    if dataset_run_id:
        steps = with_sql_columns(
            datasets.read(dataset_run_id), run_id=literal(dataset_run_id)
        )
    else:
        current_writes = datasets.current_writes()
        if current_writes.isEmpty():
            raise MissingTableError(f"{datasets.folder.path} holds no dataset")
        latest_runs = top_n_per_key(
            dataset_lists.read_all(current_writes),
            ["basket_id"],
            "processed_at DESC, run_id DESC",
        )
        latest_keys = broadcast_if_small(latest_runs.select("basket_id", "run_id"))
        steps = datasets.read_all(latest_runs).join(
            latest_keys, latest_keys.columns, "left_semi"
        )
    result = with_sql_columns(
        steps, dataset_run_id="run_id", features=array_of(FEATURE_COLUMNS)
    )
    return result.select(
        "basket_id",
        *BAR_KEY,
        "dataset_run_id",
        "ticker_idx",
        "step_no",
        "features",
        TARGET_COLUMN,
    )


def _build_training_sets(
    store: Store, settings: Settings, dataset_run_id: str | None, split: Split
) -> DataFrame:
    """Build a dataset's training sets and read back the scaled steps, preserving their bucketing by lot."""
    dataset = Dataset(store, dataset_run_id or ensure_dataset(store, settings))
    dataset.build_sets(split)
    return dataset.sets(split)[0]


def training_set_build(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    dataset_run_id: str | None = None,
) -> DataFrame:
    """Split a dataset chronologically, scale it using its training ranges, and store the sets and scalers.

    ``dataset_run_id`` defaults to the configured run, falling back to the latest dataset; if none exists, a new one
    is built. Returns one summary row per sample and ticker.
    """
    scaled_steps = _build_training_sets(
        Store(spark, input_dir, store_dir), settings, dataset_run_id, Split.of(settings)
    )
    return training_sets.summarize_samples(scaled_steps, settings.sequence_length)


def multi_step_training_set(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    dataset_run_id: str | None = None,
    horizon: int = 5,
) -> DataFrame:
    """Build training sets like ``training_set_build``, but with an array of ``horizon`` labels per sample.

    All labels of a member share one scaling range, fitted on the first label of each training sample. Any existing
    training sets for the same dataset are overwritten.
    """
    scaled_steps = _build_training_sets(
        Store(spark, input_dir, store_dir),
        settings,
        dataset_run_id,
        Split.of(settings, horizon),
    )
    summaries = training_sets.summarize_samples(
        scaled_steps, settings.sequence_length, horizon
    )
    if horizon == 1:
        summaries = with_sql_columns(
            summaries,
            label_price="array(label_price)",
            label_scaled="array(label_scaled)",
        )
    return summaries.withColumnsRenamed(
        {"label_price": "label_prices", "label_scaled": "labels_scaled"}
    )


def time_split(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each basket's expected dataset shape, chronological split, and train and test sample counts."""
    store = Store(spark, input_dir, store_dir)
    watchlist = store.read(WATCHLIST)
    panel = build_feature_panel(watchlist, store.read(DAILY_BARS), columns=())
    return training_sets.build_split_report(
        get_basket_ids(watchlist), panel.members, Split.of(settings)
    )


def scaler_fit(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the min-max range for each basket, ticker and feature on training samples only."""
    store = Store(spark, input_dir, store_dir)
    steps = build_feature_panel(store.read(WATCHLIST), store.read(DAILY_BARS)).steps()
    return training_sets.explode_scaler_ranges(
        training_sets.fit_scalers(steps, Split.of(settings))
    )
