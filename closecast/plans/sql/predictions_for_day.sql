-- Each listed ticker's prediction for 2025-03-13.
SELECT ticker, target_date IS NOT NULL AS is_predicted, predicted_price, model_run_id
FROM (SELECT DISTINCT upper(ticker) AS ticker FROM watchlist)
LEFT JOIN (SELECT * FROM finite_predictions WHERE target_date = DATE '2025-03-13') USING (ticker)
