-- The return over one bar and over twelve.
WITH earlier AS (
    SELECT *, close_price / nullif(lag(close_price) OVER w, 0) AS ratio, lag(close_price, 12) OVER w AS base
    FROM finite_bars WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
)
SELECT ticker, bar_date, ln(IF(ratio > 0, ratio, NULL)) AS log_return,
       100 * (close_price - base) / nullif(base, 0) AS price_rate_of_change
FROM earlier
