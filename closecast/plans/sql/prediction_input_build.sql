-- The last 30 steps of each ready model, computed from the newest 245 bars.
SELECT basket_id, ticker, (30 - dense_rank() OVER (PARTITION BY basket_id ORDER BY bar_date DESC))::INT AS step_no,
       feature, ticker_idx, feature_idx, bar_date, scaled_value
FROM live_model_steps(latest_bar_window)
QUALIFY step_no >= 0
