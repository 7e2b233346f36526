-- The predictions with the waiting writes merged in.
SELECT target_date, ticker, predicted_price, model_run_id, logged_at,
       CASE WHEN write_id IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS origin
FROM prediction_versions
