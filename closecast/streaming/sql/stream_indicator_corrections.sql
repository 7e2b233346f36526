-- The features of each ticker's newest bar, computed from its whole merged history.
SELECT ticker, count(*) OVER own AS n_bars, bar_date AS last_date, * EXCLUDE (ticker, bar_date)
FROM indicator_table(bar_upsert)
WINDOW own AS (PARTITION BY ticker) QUALIFY bar_date = max(bar_date) OVER own
