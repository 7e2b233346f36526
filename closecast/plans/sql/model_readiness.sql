-- What each live model lacks.
WITH needed AS (
    SELECT DISTINCT basket_id, dataset_run_id, ticker, unnest(list_append(features, 'target')) AS feature
    FROM live_members
), scalers AS (
    SELECT basket_id, count(*) AS n_needed, count(s.feature) AS n_found
    FROM needed LEFT JOIN scaler_ranges s USING (dataset_run_id, ticker, feature) GROUP BY basket_id
), history AS (
    SELECT basket_id, count(DISTINCT bar_date) AS n_steps, list_distinct(list(w.ticker)) AS with_bars
    FROM live_members LEFT JOIN latest_bar_window w USING (ticker) GROUP BY basket_id
), facts AS (
    SELECT *, (SELECT list(feature) FROM feature_order) AS known,
           (SELECT count(*) FROM scaler_ranges s WHERE s.dataset_run_id = l.dataset_run_id) AS n_saved
    FROM production_lineage l JOIN scalers USING (basket_id) JOIN history USING (basket_id)
)
SELECT basket_id, dataset_run_id, [t FOR t IN tickers IF NOT list_contains(with_bars, t)] AS missing_tickers,
       [f FOR f IN features IF NOT list_contains(known, f)] AS unknown_features,
       n_needed - n_found AS missing_scalers, n_saved - n_found AS extra_scalers, n_steps,
       list_has_all(with_bars, tickers) AND list_has_all(known, features)
           AND n_needed = n_found AND n_saved = n_found AND n_steps >= 30 AS ready
FROM facts
