-- What is stored for every listed or stored ticker.
WITH facts AS (
    SELECT ticker, basket_id FROM watchlist UNION ALL BY NAME SELECT ticker, bar_date, close_price FROM finite_bars
)
SELECT ticker, count(DISTINCT basket_id) AS n_baskets, count(bar_date) AS n_bars, count(close_price) AS n_closes,
       min(bar_date) AS first_date, max(bar_date) AS last_date,
       CASE WHEN n_bars = 0 THEN 'missing' WHEN n_baskets = 0 THEN 'unlisted'
            WHEN n_closes < 200 THEN 'short' ELSE 'ok' END AS coverage
FROM facts GROUP BY ticker
