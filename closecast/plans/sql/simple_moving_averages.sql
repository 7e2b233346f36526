-- The mean close of 50 bars and the mean volume of 20.
SELECT ticker, bar_date,
       IF(count(close_price) OVER w50 = 50, avg(close_price) OVER w50, NULL) AS sma_50,
       IF(count(volume) OVER w20 = 20, avg(volume) OVER w20, NULL) AS volume_sma
FROM finite_bars
WINDOW w50 AS (PARTITION BY ticker ORDER BY bar_date ROWS 49 PRECEDING),
       w20 AS (PARTITION BY ticker ORDER BY bar_date ROWS 19 PRECEDING)
