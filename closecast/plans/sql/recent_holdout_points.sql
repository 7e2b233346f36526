-- The last 20 test outputs of each run and ticker.
SELECT model_run_id, ticker, sample_no,
       (row_number() OVER (PARTITION BY model_run_id, ticker ORDER BY sample_no) - 1)::INT AS point_no,
       actual_price, predicted_price
FROM (
    SELECT * FROM holdout_prices
    QUALIFY row_number() OVER (PARTITION BY model_run_id, ticker ORDER BY sample_no DESC) <= 20
)
