"""Tests that chunked window sums match the recurrences, run in the JVM and distribute long series across tasks."""

import pyarrow.compute as pc
import pytest

from closecast.columns import BAR_KEY
from closecast.operators import smoothed
from closecast.operators.scan import Scan, Smoothing, DistributedScan
from closecast.operators.series import DAILY, Series, nullify_non_finite_bars
from closecast.plans.indicators import (
    directional_movement,
    exponential_averages,
    force_index,
)
from closecast.sources import schemas
from closecast.sources.store import Store
from tests.support import assert_same_rows, expected, get_physical_plan


@pytest.mark.parametrize(
    "scan",
    [Scan(DAILY, chunk_rows=9), DistributedScan(DAILY, chunk_rows=9)],
    ids=["local", "spread"],
)
@pytest.mark.parametrize(
    "family", [smoothed.with_momentum, smoothed.with_ranges, smoothed.with_force]
)
def test_chunks_shorter_than_seed_window_do_not_change_results(
    spark, awkward, scan, family
):
    bars = nullify_non_finite_bars(Store(spark, awkward).read(schemas.DAILY_BARS))
    result = family(bars, scan)
    columns = [*BAR_KEY, *result.columns[len(bars.columns) :]]
    assert_same_rows(
        result.select(columns), expected("indicator_table", awkward).select(columns)
    )


def test_long_series_uses_all_partitions_without_truncating_history(spark, written):
    # The first value is large enough to still affect the result after twenty chunks.
    df = spark.range(60_000).selectExpr(
        "'A' AS ticker", "id", "IF(id = 0, 1e100, 5 + sin(id)) AS value"
    )
    scan = DistributedScan(Series(("ticker",), "id"))
    levels = scan.smooth(scan.number(df), level=Smoothing("value", 0.01))
    partition_ids = levels.selectExpr(
        "spark_partition_id() AS task", "level"
    ).toArrow()["task"]
    assert len(partition_ids.unique()) == 8 and not levels.inputFiles()
    assert not any(
        keyword in plan
        for plan in [*written, get_physical_plan(levels)]
        for keyword in ("Python", "Arrow")
    )
    table = levels.toArrow().sort_by("id")
    expected_levels = table["value"].to_pandas().ewm(alpha=0.01, adjust=False).mean()
    assert (
        pc.max(
            pc.abs(
                pc.subtract(pc.divide(table["level"], expected_levels.to_numpy()), 1)
            )
        ).as_py()
        < 1e-10
    )


@pytest.mark.parametrize(
    "job", [exponential_averages, directional_movement, force_index]
)
def test_daily_averages_use_one_shuffle_and_no_python_udfs(spark, awkward, job):
    plan = get_physical_plan(job(spark, awkward))
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
