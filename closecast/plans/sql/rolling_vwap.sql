-- The volume-weighted typical price of 14 bars.
SELECT ticker, bar_date,
       IF(count(turnover) OVER w = 14, sum(turnover) OVER w / nullif(sum(volume) OVER w, 0), NULL) AS vwap
FROM (SELECT *, (high_price + low_price + close_price) / 3 * volume AS turnover FROM finite_bars)
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS 13 PRECEDING)
