-- The volume-weighted place of the close within its bar, over 20 bars.
WITH flows AS (
    SELECT *,
           CASE WHEN close_price IS NULL THEN NULL WHEN high_price = low_price THEN 0
                ELSE ((close_price - low_price) - (high_price - close_price)) / (high_price - low_price)
           END * volume AS flow
    FROM finite_bars
)
SELECT ticker, bar_date,
       IF(count(flow) OVER w = 20, sum(flow) OVER w / nullif(sum(volume) OVER w, 0), NULL) AS chaikin_money_flow
FROM flows WINDOW w AS (PARTITION BY ticker ORDER BY bar_date ROWS 19 PRECEDING)
