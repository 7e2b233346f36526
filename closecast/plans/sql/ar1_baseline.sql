-- Per ticker, the line through the first 80% of its pairs of closes.
WITH pairs AS (
    SELECT *, pair_no <= n_pairs * 8 // 10 AS is_train FROM close_pairs
), lines AS (
    SELECT ticker, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs WHERE is_train GROUP BY ticker HAVING min(x) < max(x)
)
SELECT ticker, count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test, slope, intercept,
       avg(abs(intercept + slope * x - y) / abs(y)) FILTER (NOT is_train AND y != 0) AS test_mape,
       intercept + slope * arg_max(y, pair_no) AS next_close
FROM (SELECT DISTINCT ticker FROM daily_bars) LEFT JOIN pairs USING (ticker) LEFT JOIN lines USING (ticker)
GROUP BY ticker, slope, intercept
