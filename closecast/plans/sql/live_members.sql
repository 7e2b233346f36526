-- The tickers of each live model, with their positions.
SELECT basket_id, model_run_id, dataset_run_id, features, unnest(tickers) AS ticker,
       (generate_subscripts(tickers, 1) - 1)::INT AS ticker_idx
FROM production_lineage WHERE lineage = 'ok'
