-- Each step of a trainable basket: its set, the mean of its scaled features, its close and its target.
SELECT basket_id, IF(step_no < train_steps, 'train', 'test') AS set_name, ticker, step_no, bar_date,
       avg(scaled) FILTER (feature != 'target') AS step_mean,
       max(scaled) FILTER (feature = 'close_price') AS close_scaled,
       max(scaled) FILTER (feature = 'target') AS target_scaled, max(value) FILTER (feature = 'target') AS target
FROM (
    SELECT *, (value - data_min) / IF(data_max = data_min, 1, data_max - data_min) AS scaled
    FROM dataset_values JOIN scaler_fit USING (basket_id, ticker, feature) JOIN time_split USING (basket_id)
)
GROUP BY ALL
