"""Tests that stored bars stay bucketed across merges and sessions, and that lookups prune unneeded files."""

import re
from datetime import date

import pyarrow.compute as pc
import pytest
from closecast.plans import lookups
from closecast.sources import schemas, tables
from closecast.sources.store import Store
from tests.support import (
    make_df,
    get_physical_plan,
    make_random_walk_bars,
    find_table_scans,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_scanned_months(plans):
    partition_filters = (
        re.search(r"PartitionFilters: \[([^\]]*)", scan)[1]
        for scan in find_table_scans(plans, "daily_bars")
    )
    return sorted(
        {
            month
            for predicate in partition_filters
            for month in re.findall(r"\d{4}-\d\d", predicate) or ["all"]
        }
    )


@pytest.mark.parametrize("share", [0, 100])
def test_bucketing_is_preserved_across_appends_merges_and_compaction(
    spark, inputs, store_dir, monkeypatch, share
):
    monkeypatch.setattr(tables, "MAX_PARTIAL_VERSIONS", 2)
    monkeypatch.setattr(tables, "MAX_PARTIAL_SHARE", share)
    table = Store(spark, inputs, store_dir).table(schemas.DAILY_BARS)
    daily_batches = list(
        zip(
            *(
                make_random_walk_bars(ticker, 4, seed)
                for seed, ticker in enumerate("ABCDE")
            )
        )
    )
    for write, bars in zip(
        (table.replace, table.append, table.upsert, table.append), daily_batches
    ):
        write(make_df(spark, schemas.DAILY_BARS, bars))
    counts = table.read().groupBy("ticker").count()
    assert table.superseded() and "Exchange" not in get_physical_plan(counts)
    assert sorted(counts.collect()) == [(ticker, 4) for ticker in "ABCDE"]
