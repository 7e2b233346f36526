-- The running sum of volume, negative where the close fell.
WITH signed AS (
    SELECT *, IF(close_price < lag(close_price) OVER (PARTITION BY ticker ORDER BY bar_date), -1, 1) * volume AS added
    FROM finite_bars
)
SELECT ticker, bar_date, IF(volume IS NULL, NULL, sum(added) OVER (PARTITION BY ticker ORDER BY bar_date)) AS obv
FROM signed
