-- The size of each table of a freshly loaded store.
SELECT 'daily_bars' AS table_name, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers FROM daily_bars
UNION ALL SELECT 'predictions', count(*), count(DISTINCT ticker) FROM predictions
UNION ALL SELECT 'scaler_ranges', count(*), count(DISTINCT ticker) FROM scaler_ranges
UNION ALL SELECT 'dataset_runs', count(*), NULL FROM dataset_runs
UNION ALL SELECT 'model_runs', count(*), NULL FROM model_runs
UNION ALL SELECT 'model_versions', count(*), NULL FROM model_versions
UNION ALL SELECT unnest(['processed_features', 'scaled_sets', 'performance_log']), 0, 0
