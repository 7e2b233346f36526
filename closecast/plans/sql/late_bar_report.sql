-- What each ticker's deliveries would do to its stored bars.
WITH effects AS (
    SELECT d.ticker, d.bar_date,
           CASE WHEN coalesce(d.bar_date > (SELECT max(bar_date) FROM daily_bars WHERE ticker = d.ticker), true)
                    THEN 'appended'
                WHEN s.ticker IS NULL THEN 'backfilled'
                WHEN [d.open_price, d.high_price, d.low_price, d.close_price, d.volume, d.dividends, d.stock_splits]
                    IS NOT DISTINCT FROM
                     [s.open_price, s.high_price, s.low_price, s.close_price, s.volume, s.dividends, s.stock_splits]
                    THEN 'unchanged'
                ELSE 'corrected' END AS effect
    FROM newest_deliveries d LEFT JOIN finite_bars s ON s.ticker = d.ticker AND s.bar_date = d.bar_date
)
SELECT ticker,
       count(*) FILTER (effect = 'appended') AS n_appended,
       count(*) FILTER (effect = 'backfilled') AS n_backfilled,
       count(*) FILTER (effect = 'corrected') AS n_corrected,
       count(*) FILTER (effect = 'unchanged') AS n_unchanged,
       min(bar_date) FILTER (effect != 'unchanged') AS first_changed_date
FROM effects GROUP BY ticker
