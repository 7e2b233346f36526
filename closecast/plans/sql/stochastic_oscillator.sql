-- The close's place within the range of 14 bars.
WITH ranges AS (
    SELECT *, IF(count(high_price + low_price) OVER w = 14, max(high_price) OVER w, NULL) AS h,
           min(low_price) OVER w AS l
    FROM finite_bars WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS 13 PRECEDING)
), places AS (
    SELECT *, 100 * (close_price - l) / nullif(h - l, 0) AS k, -100 * (h - close_price) / nullif(h - l, 0) AS r
    FROM ranges
)
SELECT ticker, bar_date, k AS stochastic_k, IF(count(k) OVER w3 = 3, avg(k) OVER w3, NULL) AS stochastic_d,
       r AS williams_r
FROM places WINDOW w3 AS (PARTITION BY ticker ORDER BY bar_date ROWS 2 PRECEDING)
