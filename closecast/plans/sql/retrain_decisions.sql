-- The retraining decision per basket and day.
SELECT basket_id, target_date, count(*) AS n_predicted, count(mae) AS n_scored,
       count(*) FILTER (mape > 0.10) AS mape_breaches, count(*) FILTER (direction_accuracy = 0) AS direction_breaches,
       mape_breaches + direction_breaches > 0 AS retrain
FROM basket_members JOIN predictions USING (ticker) LEFT JOIN prediction_scoring USING (ticker, target_date)
GROUP BY basket_id, target_date
