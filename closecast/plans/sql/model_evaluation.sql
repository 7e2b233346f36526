-- The errors of each run.
WITH batches AS (
    SELECT model_run_id, floor(sample_no / 64) AS batch_no, avg(scaled_error * scaled_error) AS loss
    FROM holdout_prices WHERE predicted_price IS NOT NULL AND actual_price IS NOT NULL GROUP BY ALL
)
SELECT model_run_id, count(mse) AS n_tickers, coalesce(sum(n_samples), 0)::BIGINT AS n_samples, test_loss,
       avg(mse) AS avg_mse, avg(mape) AS avg_mape, avg(direction_accuracy) AS avg_direction_accuracy
FROM model_runs LEFT JOIN ticker_evaluation USING (model_run_id)
LEFT JOIN (SELECT model_run_id, avg(loss) AS test_loss FROM batches GROUP BY ALL) USING (model_run_id)
GROUP BY model_run_id, test_loss
