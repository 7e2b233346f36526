-- Each ticker's newest prediction after all writes.
SELECT ticker, target_date, predicted_price, model_run_id, logged_at, write_id
FROM prediction_versions QUALIFY target_date = max(target_date) OVER (PARTITION BY ticker)
