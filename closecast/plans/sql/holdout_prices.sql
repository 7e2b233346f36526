-- The test outputs in price units.
SELECT model_run_id, o.ticker, sample_no, predicted_scaled - target_scaled AS scaled_error,
       IF(isfinite(target_scaled), target_scaled * width + data_min, NULL) AS actual_price,
       IF(isfinite(predicted_scaled), predicted_scaled * width + data_min, NULL) AS predicted_price
FROM holdout_outputs o LEFT JOIN model_runs r USING (model_run_id)
LEFT JOIN finite_ranges s ON s.dataset_run_id = r.dataset_run_id AND s.ticker = o.ticker AND feature = 'target'
