-- The test MAPE that each run logged last.
SELECT model_run_id, basket_id, started_at,
       [m.score FOR m IN metrics IF m.metric = 'final_avg_mape_test'][-1] AS logged_mape
FROM model_runs
