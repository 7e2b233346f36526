"""Tests for the persisted output and idempotency of the merge jobs."""

import pyarrow.compute as pc
import pytest

from closecast.columns import BAR_KEY, FEATURE_COLUMNS
from closecast.plans import features, indicators, registry
from closecast.settings import DEFAULTS, Settings
from closecast.sources import schemas
from closecast.sources.store import Store
from tests.support import (
    assert_same_rows,
    index_by_key,
    expected,
    read_input,
)

RUN_ID = DEFAULTS.run_id


@pytest.fixture
def store(spark, awkward, store_dir) -> Store:
    return Store(spark, awkward, store_dir)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (indicators.indicator_refresh, [schemas.INDICATOR_TABLE, schemas.DAILY_BARS]),
        (registry.model_promotion, [schemas.MODEL_VERSIONS]),
    ],
)
def test_job_is_idempotent(spark, awkward, store_dir, store, job, tables):
    job(spark, awkward, store_dir)
    assert all(store.table(spec).exists() for spec in tables)
    snapshots = [store.read(spec).toArrow() for spec in tables]
    job(spark, awkward, store_dir)
    for spec, snapshot in zip(tables, snapshots):
        assert snapshot.num_rows
        assert_same_rows(store.read(spec), snapshot, tolerance=0)


def test_pruning_writes_selected_features_for_every_basket_ticker(
    spark, awkward, store_dir, store
):
    decisions = index_by_key(
        features.correlated_feature_pruning(spark, awkward, store_dir),
        "basket_id",
        "feature",
    )
    selected_features = [name for name in FEATURE_COLUMNS if decisions[1, name]["kept"]]
    assert (
        index_by_key(store.runs(schemas.KEPT_FEATURES).read(RUN_ID), "basket_id")[1][
            "features"
        ]
        == selected_features
    )
    pruned_df = store.runs(schemas.PRUNED_FEATURES).read(RUN_ID).filter("basket_id = 1")
    expected_rows = expected("indicator_table", awkward).filter(
        pc.field("ticker").isin(["PLAIN", "HOLES", "ALTERNATE"])
    )
    feature_exprs = [
        f"feature_values[{position}] AS {name}"
        for position, name in enumerate(selected_features)
    ]
    assert_same_rows(
        pruned_df.selectExpr(*BAR_KEY, *feature_exprs),
        expected_rows.select([*BAR_KEY, *selected_features]),
    )


def test_promotion_leaves_one_production_version_and_reports_unregistered_winners(
    spark, awkward, store_dir, store
):
    decisions = index_by_key(
        registry.model_promotion(spark, awkward, store_dir), "basket_id"
    )
    versions_df = store.read(schemas.MODEL_VERSIONS)
    assert versions_df.count() == read_input(awkward, schemas.MODEL_VERSIONS).num_rows
    production_versions = index_by_key(
        versions_df.filter("alias_name = 'Production'"), "basket_id"
    )
    assert all(
        production_versions[basket]["version_no"] == str(row["new_version"])
        for basket, row in decisions.items()
    )
    assert production_versions[1]["version_no"] == "100"
    assert store.runs(schemas.FINDINGS).read(f"promotion-{RUN_ID}").collect() == [
        (5, None, "winner_without_version")
    ]


def test_promotion_respects_configured_metric_and_direction(spark, awkward):
    decisions = index_by_key(
        registry.model_promotion(
            spark, awkward, settings=Settings(higher_is_better=True)
        ),
        "basket_id",
    )
    assert [basket for basket, row in decisions.items() if row["promote"]] == [124]
    loss_settings = Settings(promotion_metric="train_loss")
    loss_decisions = index_by_key(
        registry.model_promotion(spark, awkward, settings=loss_settings), "basket_id"
    )
    assert loss_decisions[2]["promote"] and not loss_decisions[6]["promote"]
