-- Each basket's chain from alias to dataset.
WITH chain AS (
    SELECT b.basket_id, live_version, v.model_run_id, model_type, r.dataset_run_id,
           r.model_run_id AS found_run, d.dataset_run_id AS found_dataset,
           [IF(len(l) > 0 AND list_unique(l) = len(l), l, NULL)
            FOR l IN [IF(len(scaler_tickers) > 0, scaler_tickers, tickers), features]] AS lists
    FROM (SELECT DISTINCT basket_id FROM watchlist) b
    LEFT JOIN live_versions v ON v.basket_id = b.basket_id
    LEFT JOIN model_runs r ON r.model_run_id = v.model_run_id
    LEFT JOIN decoded_datasets d ON d.dataset_run_id = nullif(r.dataset_run_id, '')
)
SELECT basket_id, live_version, model_run_id, model_type, dataset_run_id, lists[1] AS tickers, lists[2] AS features,
       CASE WHEN live_version IS NULL THEN 'no_alias' WHEN found_run IS NULL THEN 'no_run'
            WHEN coalesce(dataset_run_id, '') = '' THEN 'no_dataset_id' WHEN found_dataset IS NULL THEN 'no_dataset'
            WHEN tickers IS NULL OR features IS NULL THEN 'bad_lists' ELSE 'ok' END AS lineage
FROM chain
