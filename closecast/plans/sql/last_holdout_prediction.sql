-- The last test prediction of each run and ticker.
SELECT model_run_id, ticker, sample_no, predicted_price
FROM holdout_prices QUALIFY sample_no = max(sample_no) OVER (PARTITION BY model_run_id, ticker)
