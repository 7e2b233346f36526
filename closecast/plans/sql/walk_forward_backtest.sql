-- Each close forecast by the line through all earlier pairs.
SELECT ticker, bar_date, pair_no - 1 AS n_train, x AS previous_close, y AS actual_price,
       IF(min(x) OVER w < max(x) OVER w, regr_intercept(y, x) OVER w + regr_slope(y, x) OVER w * x, NULL)
           AS predicted_price
FROM close_pairs
WINDOW w AS (PARTITION BY ticker ORDER BY pair_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY n_train >= 30
