-- The bars that have a close, numbered from 1, with the change from the one before.
SELECT ticker, bar_date, close_price, row_number() OVER w AS n, close_price - lag(close_price) OVER w AS change
FROM finite_bars WHERE close_price IS NOT NULL
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
