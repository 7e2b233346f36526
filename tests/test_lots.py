"""Tests that features are computed within their lot partitions and reach training sets and models without a shuffle."""

import re
from datetime import date, timedelta

import pytest

from closecast.columns import LOT
from closecast.operators import lots, skew, training_sets
from closecast.operators.dataset import feature_completeness, build_feature_panel
from closecast.operators.series import DAILY, by_ticker, nullify_non_finite_bars
from closecast.operators.training_sets import Split
from closecast.plans import datasets
from closecast.runtime import materialize
from closecast.settings import DEFAULTS
from closecast.sources import schemas
from closecast.sources.store import Store
from tests.support import (
    NOON,
    assert_same_rows,
    write_input_file,
    expected,
    make_df,
    get_physical_plan,
    make_random_walk_bars,
)

RUN, SPLIT = DEFAULTS.run_id, Split.of(DEFAULTS)
WATCHLIST = [
    {"basket_id": index // 10, "list_pos": index, "ticker": f"T{index % 10}"}
    for index in range(12)
]


@pytest.fixture(scope="module")
def given(spark, tmp_path_factory):
    """Create an input directory with a basket spanning two lots and a small basket that shares its tickers."""
    input_dir = tmp_path_factory.mktemp("lots")
    write_input_file(input_dir, schemas.WATCHLIST, WATCHLIST)
    write_input_file(
        input_dir,
        schemas.DAILY_BARS,
        [bar for n in range(10) for bar in make_random_walk_bars(f"T{n}", 230 + n, n)],
    )
    return input_dir


@pytest.fixture(scope="module")
def dataset(spark, given) -> datasets.Dataset:
    store = Store(spark, given)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lots, "STEPS_PER_TASK", 200)
        return datasets.Dataset(store, datasets.ensure_training_sets(store, DEFAULTS))


def trades(n_trades):
    timestamps = [NOON + timedelta(seconds=30 * index) for index in range(n_trades)]
    return [
        {
            "tick_id": index,
            "ticker": "T0",
            "traded_at": timestamp,
            "price": 9.0 + index % 7,
            "quantity": 1,
        }
        for index, timestamp in enumerate(timestamps)
    ]


def assert_features_computed_after_last_shuffle(steps):
    downstream_plan, arrow_node, _ = get_physical_plan(steps).partition("MapInArrow")
    assert arrow_node and "Exchange" not in downstream_plan


def get_shuffled_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", exchange_input))
        for exchange_input in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def count_shuffles(df, *column_names: str) -> int:
    return sum(
        not shuffled_columns.isdisjoint(column_names)
        for shuffled_columns in get_shuffled_columns(df)
    )


def test_ticker_is_complete_when_feature_is_first_populated_late(spark):
    late_volume_bars = [
        bar | {"volume": None} if index < 260 else bar
        for index, bar in enumerate(make_random_walk_bars("LATE", 300, 1))
    ]
    null_volume_bars = [
        bar | {"volume": None} for bar in make_random_walk_bars("NEVER", 300, 2)
    ]
    completeness = feature_completeness(
        nullify_non_finite_bars(
            make_df(spark, schemas.DAILY_BARS, late_volume_bars + null_volume_bars)
        )
    )
    assert dict(completeness.collect()) == {"LATE": True, "NEVER": False}


def test_stored_steps_are_scaled_without_shuffle_despite_small_file_splits(
    spark, dataset
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        scaled = training_sets.scale_steps(dataset.steps(), SPLIT)
        assert "Exchange" not in get_physical_plan(
            scaled
        ) and "SelectedBucketsCount: 16 out of 16" in get_physical_plan(scaled)
        assert_same_rows(
            scaled,
            training_sets.scale_steps(dataset.steps().drop(LOT), SPLIT),
            tolerance=0,
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_latest_dataset_load_shuffles_steps_only_above_broadcast_limit(
    spark, dataset, given, as_if_large, monkeypatch
):
    broadcast_result = datasets.newest_dataset_load(
        spark, given, dataset.store.folder.path
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 1)
    shuffle_result = datasets.newest_dataset_load(
        spark, given, dataset.store.folder.path
    )
    assert (
        count_shuffles(broadcast_result, "rsi"),
        count_shuffles(shuffle_result, "rsi"),
    ) == (0, 1)
    assert_same_rows(broadcast_result, shuffle_result, tolerance=0)


def assert_samples_built_without_shuffle(job, spark, given):
    samples = job(spark, given)
    assert not get_shuffled_columns(samples)
    assert_same_rows(samples, expected(job.__name__, given))


def test_samples_are_built_without_shuffle(spark, given):
    assert_samples_built_without_shuffle(datasets.training_set_build, spark, given)


def test_multi_step_samples_are_built_without_shuffle(spark, given):
    assert_samples_built_without_shuffle(datasets.multi_step_training_set, spark, given)


def test_scaler_fit_shuffles_bars_once_without_shuffling_features(
    spark, given, as_if_large
):
    ranges = datasets.scaler_fit(spark, given)
    assert (count_shuffles(ranges, "close_price"), count_shuffles(ranges, "rsi")) == (
        1,
        0,
    )


@pytest.fixture
def scratch_tables(monkeypatch, as_if_large) -> list:
    """Record every DataFrame materialized for a feature panel during the test."""
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr("closecast.operators.dataset.materialize", materialize_spy)
    return materialized_dfs


def test_calendars_are_merged_without_replicating_date_rows_per_basket(
    spark, scratch_tables
):
    # The histories have different gaps and end dates, and include dates before and after the Unix epoch.
    histories = [
        make_random_walk_bars(f"T{n}", 220, n, date(1970, 3, 1 + n), step=n + 2)
        for n in range(3)
    ]
    bars = make_df(
        spark, schemas.DAILY_BARS, [bar for history in histories for bar in history]
    )
    members = build_feature_panel(
        make_df(spark, schemas.WATCHLIST, WATCHLIST), bars
    ).members
    assert {
        row.basket_id: (row.n_tickers, row.calendar) for row in members.collect()
    } == {
        basket_id: (
            n_tickers,
            sorted(
                {
                    bar["bar_date"]
                    for history in histories[:n_tickers]
                    for bar in history[:-2]
                }
            ),
        )
        for basket_id, n_tickers in ((0, 3), (1, 2))
    }
    (calendars,) = (df for df in scratch_tables if "ticker" not in df.columns)
    assert count_shuffles(calendars, "bar_date") == 1
    assert (
        "bar_date" not in get_physical_plan(calendars).partition("ShuffledHashJoin")[0]
    )


def test_completeness_check_shuffles_only_first_months_of_complete_history(
    spark, as_if_large, monkeypatch
):
    history = make_random_walk_bars("LONG", 700, 1)
    shuffled_dates = []

    def by_ticker_spy(df):
        assert not get_shuffled_columns(df)
        shuffled_dates.extend(row.bar_date for row in df.collect())
        return by_ticker(df)

    for module in ("dataset", "series"):
        monkeypatch.setattr(f"closecast.operators.{module}.by_ticker", by_ticker_spy)
    assert dict(
        feature_completeness(
            nullify_non_finite_bars(make_df(spark, schemas.DAILY_BARS, history))
        ).collect()
    ) == {"LONG": True}
    assert sorted(shuffled_dates) == [
        bar["bar_date"] for bar in history if bar["bar_date"] < date(2023, 12, 1)
    ]
