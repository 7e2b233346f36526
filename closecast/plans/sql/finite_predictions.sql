-- The stored predictions with NaN and the infinities as null.
SELECT target_date, ticker, IF(isfinite(predicted_price), predicted_price, NULL) AS predicted_price, model_run_id
FROM predictions
