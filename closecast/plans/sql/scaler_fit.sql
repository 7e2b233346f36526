-- The ranges that the training samples cover.
SELECT basket_id, ticker, feature, min(value) AS data_min, max(value) AS data_max
FROM dataset_values JOIN time_split USING (basket_id)
WHERE trainable AND IF(feature = 'target', step_no BETWEEN 30 AND train_steps - 1, step_no <= train_steps - 2)
GROUP BY basket_id, ticker, feature
