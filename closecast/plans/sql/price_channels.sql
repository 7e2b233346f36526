-- The Donchian and Keltner channels of 20 bars.
WITH lines AS (
    SELECT *, (4 * high_price - 2 * low_price + close_price) / 3 AS upper_line,
           (4 * low_price - 2 * high_price + close_price) / 3 AS lower_line
    FROM finite_bars
)
SELECT ticker, bar_date,
       IF(count(high_price) OVER w = 20, max(high_price) OVER w, NULL) AS donchian_high,
       IF(count(low_price) OVER w = 20, min(low_price) OVER w, NULL) AS donchian_low,
       IF(count(upper_line) OVER w = 20, avg(upper_line) OVER w, NULL) AS keltner_high,
       IF(count(lower_line) OVER w = 20, avg(lower_line) OVER w, NULL) AS keltner_low
FROM lines WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS 19 PRECEDING)
