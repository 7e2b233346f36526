-- The retraining decision per basket for 2025-03-12.
SELECT basket_id, count(p.ticker) AS n_predicted, count(mae) AS n_scored, max(mape) AS worst_mape,
       count(*) FILTER (mape > 0.10 OR direction_accuracy < 0.55) AS n_breaches, n_breaches > 0 AS retrain,
       min(nullif(p.model_run_id, '')) AS model_run_id
FROM basket_members m
LEFT JOIN predictions p ON p.ticker = m.ticker AND p.target_date = DATE '2025-03-12'
LEFT JOIN prediction_scoring s ON s.ticker = p.ticker AND s.target_date = p.target_date
GROUP BY basket_id
