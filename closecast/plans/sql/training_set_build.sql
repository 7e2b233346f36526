-- One summary row per sample of 30 steps.
SELECT basket_id, set_name, (row_number() OVER w - 1)::INT AS sample_no, ticker,
       bar_date AS first_date, lead(bar_date, 29) OVER w AS last_date,
       avg(step_mean) OVER (w ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS x_mean,
       lead(close_scaled, 29) OVER w AS last_close_scaled,
       lead(target, 30) OVER w AS label_price, lead(target_scaled, 30) OVER w AS label_scaled
FROM scaled_steps
WINDOW w AS (PARTITION BY basket_id, set_name, ticker ORDER BY step_no)
QUALIFY label_price IS NOT NULL
