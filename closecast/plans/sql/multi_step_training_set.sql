-- One summary row per sample of 30 steps with five labels.
WITH cells AS (
    SELECT *, IF(IF(feature = 'target', step_no BETWEEN 30 AND train_steps - 5, step_no <= train_steps - 6), value, NULL)
                  AS seen
    FROM dataset_values JOIN time_split USING (basket_id) WHERE train_steps >= 35
), scaled_cells AS (
    SELECT *, (value - min(seen) OVER w) / coalesce(nullif(max(seen) OVER w - min(seen) OVER w, 0), 1) AS scaled
    FROM cells WINDOW w AS (PARTITION BY basket_id, ticker, feature)
), set_steps AS (
    SELECT basket_id, IF(step_no < train_steps, 'train', 'test') AS set_name, ticker, step_no, bar_date,
           avg(scaled) FILTER (feature != 'target') AS step_mean,
           max(scaled) FILTER (feature = 'close_price') AS close_scaled,
           max(scaled) FILTER (feature = 'target') AS target_scaled, max(value) FILTER (feature = 'target') AS target
    FROM scaled_cells GROUP BY ALL
)
SELECT basket_id, set_name, (row_number() OVER w - 1)::INT AS sample_no, ticker,
       bar_date AS first_date, lead(bar_date, 29) OVER w AS last_date,
       avg(step_mean) OVER (w ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS x_mean,
       lead(close_scaled, 29) OVER w AS last_close_scaled,
       list(target) OVER (w ROWS BETWEEN 30 FOLLOWING AND 34 FOLLOWING) AS label_prices,
       list(target_scaled) OVER (w ROWS BETWEEN 30 FOLLOWING AND 34 FOLLOWING) AS labels_scaled
FROM set_steps
WINDOW w AS (PARTITION BY basket_id, set_name, ticker ORDER BY step_no)
QUALIFY len(label_prices) = 5
