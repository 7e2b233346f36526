-- Each run's live errors next to its logged test error.
WITH per_ticker AS (
    SELECT model_run_id, ticker, count(*) AS n, avg(mape) AS mape, avg(direction_accuracy) AS direction
    FROM prediction_scoring GROUP BY ALL
), logged AS (
    SELECT model_run_id, IF(isfinite(logged_mape), logged_mape, NULL) AS logged_mape FROM logged_mapes
)
SELECT model_run_id, sum(n)::BIGINT AS n_scored, count(*) AS n_tickers, avg(mape) AS live_mape,
       avg(direction) AS live_direction, logged_mape, coalesce(live_mape > logged_mape, false) AS degraded
FROM per_ticker JOIN logged USING (model_run_id) GROUP BY model_run_id, logged_mape
