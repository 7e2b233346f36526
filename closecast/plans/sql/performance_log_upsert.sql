-- The log after scoring the stored data, and scoring again with the feed and the writes merged in.
WITH second_pass AS (
    SELECT target_date, p.ticker, 2 AS pass_no, model_run_id, a.close_price AS actual_price, predicted_price,
           abs(predicted_price - actual_price) AS mae, mae AS rmse, mae / nullif(abs(actual_price), 0) AS mape,
           (sign(predicted_price - b.close_price) = sign(actual_price - b.close_price))::DOUBLE AS direction_accuracy
    FROM prediction_upsert p
    JOIN bar_upsert a ON a.ticker = p.ticker AND a.bar_date = target_date
    LEFT JOIN bar_upsert b ON b.ticker = p.ticker AND b.bar_date = target_date - 1 AND isfinite(b.close_price)
    WHERE isfinite(predicted_price) AND isfinite(a.close_price)
)
SELECT * FROM second_pass
UNION ALL BY NAME
SELECT *, 1 AS pass_no FROM prediction_scoring ANTI JOIN second_pass USING (target_date, ticker, model_run_id)
