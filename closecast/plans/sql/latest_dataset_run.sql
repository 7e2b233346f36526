-- Each basket's newest dataset and the members that it lacks.
SELECT basket_id, dataset_run_id, processed_at, features, tickers,
       IF(tickers IS NULL, NULL,
          (SELECT count(*) FROM basket_members m
           WHERE m.basket_id = d.basket_id AND NOT list_contains(tickers, ticker))) AS n_uncovered
FROM decoded_datasets d
QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY processed_at DESC, dataset_run_id DESC) = 1
