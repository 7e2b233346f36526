-- The saved scaler ranges with their width, which is 1 for equal bounds and null for a missing one.
WITH bounds AS (
    SELECT dataset_run_id, ticker, feature,
           IF(isfinite(data_min), data_min, NULL) AS data_min, IF(isfinite(data_max), data_max, NULL) AS data_max
    FROM scaler_ranges
)
SELECT *, IF(data_max = data_min, 1, data_max - data_min) AS width FROM bounds
