-- One document per basket and day with predictions.
SELECT basket_id, target_date, min(nullif(model_run_id, '')) AS model_run_id,
       list(ticker ORDER BY ticker) AS tickers, list(predicted_price ORDER BY ticker) AS prices,
       target_date = max(target_date) OVER (PARTITION BY basket_id) AS is_latest
FROM basket_members JOIN finite_predictions USING (ticker) GROUP BY basket_id, target_date
