-- The errors of each run and ticker.
WITH used AS (
    SELECT *, predicted_price - actual_price AS miss,
           sign(predicted_price - lag(predicted_price) OVER w) = sign(actual_price - lag(actual_price) OVER w) AS agrees
    FROM holdout_prices WHERE predicted_price IS NOT NULL AND actual_price IS NOT NULL
    WINDOW w AS (PARTITION BY model_run_id, ticker ORDER BY sample_no)
)
SELECT model_run_id, ticker, count(miss) AS n_samples, avg(miss * miss) AS mse,
       avg(abs(miss) / greatest(abs(actual_price), pow(2, -52))) AS mape, avg(agrees::DOUBLE) AS direction_accuracy
FROM (SELECT DISTINCT model_run_id, ticker FROM holdout_outputs) LEFT JOIN used USING (model_run_id, ticker)
GROUP BY model_run_id, ticker
