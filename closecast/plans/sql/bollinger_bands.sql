-- The mean close of 15 bars, plus and minus two standard deviations.
SELECT ticker, bar_date,
       IF(list_count(closes) = 15, list_avg(closes) + 2 * list_stddev_pop(closes), NULL) AS bb_high,
       IF(list_count(closes) = 15, list_avg(closes) - 2 * list_stddev_pop(closes), NULL) AS bb_low
FROM (
    SELECT *, list(close_price) OVER (PARTITION BY ticker ORDER BY bar_date ROWS 14 PRECEDING) AS closes
    FROM finite_bars
)
