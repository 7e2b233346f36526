"""Lookups on stored bars, using bucket pruning by ticker or partition pruning by month."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from closecast.columns import BAR_KEY, BAR_VALUE_COLUMNS
from closecast.functions.sql import with_sql_columns, literal
from closecast.operators import bars, feed
from closecast.operators.baskets import filter_listed_tickers
from closecast.operators.series import BAR_POSITION_EXPRS
from closecast.runtime import create_scratch_folder
from closecast.sources.schemas import BAR_FEED, DAILY_BARS, HIGH_WATER_MARKS, WATCHLIST
from closecast.sources.store import Store

log = logging.getLogger(__name__)

# Maximum number of tickers to collect and push down as a scan filter. More would hit most buckets anyway.
MAX_FILTERED_TICKERS = 1000


class NoBarsError(ValueError):
    """Raised when none of the requested tickers has a stored bar."""


def read_ticker_bars(store: Store, tickers_df: DataFrame) -> DataFrame:
    """Read the requested tickers' bars, using bucket pruning for small requests and a join for large ones."""
    bars_df = store.read(DAILY_BARS)
    literals = [
        literal(row.ticker)
        for row in tickers_df.select("ticker").distinct().take(MAX_FILTERED_TICKERS + 1)
    ]
    if len(literals) > MAX_FILTERED_TICKERS:
        return filter_listed_tickers(bars_df, tickers_df)
    return (
        bars_df.filter(f"ticker IN ({', '.join(literals)})")
        if literals
        else bars_df.limit(0)
    )


def _load_monthly_watermarks(store: Store) -> DataFrame | None:
    """Return the watermarks of the bars' base snapshot, persisted on first use, or None if there is no snapshot."""
    base_name = store.holds(DAILY_BARS) and store.table(DAILY_BARS).base_name()
    if not base_name:
        return None
    watermark_table = store.runs(HIGH_WATER_MARKS)
    if watermark_table.has(base_name):
        return watermark_table.read(base_name)
    return watermark_table.write(
        base_name, bars.compute_monthly_watermarks(store.table(DAILY_BARS).read_base())
    )


def read_latest_bar_keys(store: Store) -> DataFrame:
    """Return a small set of stored bar keys that includes each ticker's latest.

    Bars are never deleted, so the watermarks and the few rows written since the base snapshot are sufficient.
    """
    watermarks = _load_monthly_watermarks(store)
    if watermarks is None:
        return store.read(DAILY_BARS).select(*BAR_KEY)
    return (
        watermarks.filter("is_newest")
        .select(*BAR_KEY)
        .union(store.table(DAILY_BARS).read_since_base().select(*BAR_KEY))
    )


def recent_bars(
    store: Store, tickers_df: DataFrame, n_bars: int, before: str = "DATE '9999-12-31'"
) -> DataFrame:
    """Read only the month partitions that contain each requested ticker's latest ``n_bars`` before a cutoff date.

    ``before`` is a SQL expression for the cutoff, evaluated against ``tickers_df``. The result may include other bars.
    """
    watermarks = _load_monthly_watermarks(store)
    if watermarks is None:
        return store.read(DAILY_BARS)
    months = bars.find_lookback_months(
        watermarks,
        tickers_df.selectExpr("ticker", f"{before} AS cutoff").distinct(),
        n_bars,
    )
    return store.table(DAILY_BARS).read_months([month for (month,) in months.collect()])


def _load_histories(store: Store, tickers_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the numbered bars and the tickers that have no bars. ``tickers_df`` must be deduplicated."""
    bars_df = read_ticker_bars(store, tickers_df)
    if bars_df.isEmpty():
        raise NoBarsError("no requested ticker has bars")
    history_df = with_sql_columns(bars_df, bar_no=BAR_POSITION_EXPRS["bar_no"]).select(
        *BAR_KEY, "bar_no", *BAR_VALUE_COLUMNS
    )
    return history_df, tickers_df.join(
        bars_df.select("ticker").distinct(), "ticker", "left_anti"
    )


def ticker_history(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Read the full history of ``tickers`` (default: the whole watchlist), numbered from the oldest bar.

    The lookup is read-only. Tickers are matched exactly and values are returned as stored. Tickers without bars are
    logged and skipped; :class:`NoBarsError` is raised if no requested ticker has any.
    """
    store = Store(spark, input_dir, store_dir)
    tickers_df = (
        store.read(WATCHLIST)
        if tickers is None
        else spark.createDataFrame(zip(tickers), "ticker string")
    )
    history_df, missing_df = _load_histories(
        store, tickers_df.select("ticker").distinct()
    )
    if examples := [row.ticker for row in missing_df.take(10)]:
        log.warning("there are no bars for tickers such as %s", examples)
    return history_df


def ticker_history_lookup(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Import the bars bucketed by ticker, upsert the feed, and load the history of every watchlist ticker.

    Watchlist tickers without bars are reported as findings. Use ``ticker_history`` for the lookup alone.
    """
    store = Store(spark, input_dir, store_dir or create_scratch_folder(spark).path)
    table = store.imported(DAILY_BARS)
    table.upsert(
        bars.to_stored_bars(feed.deliveries(store.read(BAR_FEED)), table.read())
    )
    history_df, missing_df = _load_histories(
        store, store.read(WATCHLIST).select("ticker").distinct()
    )
    store.report("ticker_history", with_sql_columns(missing_df, finding="'no_bars'"))
    return history_df
