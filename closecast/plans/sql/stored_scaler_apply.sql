-- The bar values scaled by every saved dataset of their ticker.
WITH cells AS (
    SELECT dataset_run_id, ticker, bar_date, feature, (value - data_min) / width AS scaled,
           value < data_min OR value > data_max AS outside
    FROM (
        SELECT * FROM finite_bars UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (ticker, bar_date))))
    )
    JOIN (SELECT DISTINCT dataset_run_id, ticker FROM scaler_ranges) USING (ticker)
    LEFT JOIN finite_ranges USING (dataset_run_id, ticker, feature)
)
SELECT dataset_run_id, ticker, bar_date,
       max(scaled) FILTER (feature = 'open_price') AS open_price,
       max(scaled) FILTER (feature = 'high_price') AS high_price,
       max(scaled) FILTER (feature = 'low_price') AS low_price,
       max(scaled) FILTER (feature = 'close_price') AS close_price,
       max(scaled) FILTER (feature = 'volume') AS volume,
       max(scaled) FILTER (feature = 'dividends') AS dividends,
       max(scaled) FILTER (feature = 'stock_splits') AS stock_splits,
       (count(scaled) FILTER (outside))::INT AS n_outside
FROM cells GROUP BY dataset_run_id, ticker, bar_date
