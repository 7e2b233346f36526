-- The typical price's distance from its 20-bar mean, over 0.015 mean absolute deviations.
WITH windows AS (
    SELECT ticker, bar_date,
           list((high_price + low_price + close_price) / 3)
               OVER (PARTITION BY ticker ORDER BY bar_date ROWS 19 PRECEDING) AS prices
    FROM finite_bars
)
SELECT ticker, bar_date,
       IF(list_count(prices) = 20 AND list_min(prices) < list_max(prices),
          (prices[-1] - m) / (0.015 * list_avg([abs(p - m) FOR p IN prices])), NULL) AS cci
FROM (SELECT *, list_avg(prices) AS m FROM windows)
