-- The bars that have a high, a low and a close, numbered from 0, with their true range and their neighbours.
SELECT ticker, bar_date, high_price, low_price, close_price, row_number() OVER w - 1 AS n,
       lag(high_price) OVER w AS high_1, lag(high_price, 2) OVER w AS high_2,
       lag(low_price) OVER w AS low_1, lag(low_price, 2) OVER w AS low_2,
       greatest(high_price - low_price, abs(high_price - lag(close_price) OVER w),
                abs(low_price - lag(close_price) OVER w)) AS true_range
FROM finite_bars WHERE high_price + low_price + close_price IS NOT NULL
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
