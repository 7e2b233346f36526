-- Every prediction that has a price and a close, with its errors.
SELECT target_date, p.ticker, model_run_id, a.close_price AS actual_price, predicted_price,
       abs(predicted_price - actual_price) AS mae, mae AS rmse, mae / nullif(abs(actual_price), 0) AS mape,
       (sign(predicted_price - b.close_price) = sign(actual_price - b.close_price))::DOUBLE AS direction_accuracy
FROM finite_predictions p
JOIN finite_bars a ON a.ticker = p.ticker AND a.bar_date = target_date
LEFT JOIN finite_bars b ON b.ticker = p.ticker AND b.bar_date = target_date - 1
WHERE predicted_price IS NOT NULL AND a.close_price IS NOT NULL
