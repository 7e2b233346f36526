-- The ready models' features, filled, aligned and scaled, on every date of their tickers' bars.
WITH served AS (
    SELECT m.* FROM live_members m JOIN model_readiness USING (basket_id) WHERE ready
), grid AS (
    SELECT *, greatest(bar_date, first_date) AS lookup_date
    FROM (SELECT DISTINCT basket_id, bar_date FROM served JOIN daily_bars USING (ticker))
    JOIN served USING (basket_id)
    JOIN (SELECT ticker, min(bar_date) AS first_date FROM daily_bars GROUP BY ticker) USING (ticker)
), cells AS (
    SELECT basket_id, dataset_run_id, g.ticker, ticker_idx, g.bar_date, b.bar_date AS source_date,
           unnest(features) AS feature, (generate_subscripts(features, 1) - 1)::INT AS feature_idx
    FROM grid g ASOF JOIN daily_bars b ON b.ticker = g.ticker AND g.lookup_date >= b.bar_date
)
SELECT basket_id, ticker, feature, ticker_idx, feature_idx, bar_date, coalesce(filled, 0) AS value,
       (coalesce(filled, 0) - data_min) / width AS scaled_value
FROM cells
JOIN (SELECT ticker, bar_date AS source_date, feature, filled FROM feature_values) USING (ticker, source_date, feature)
JOIN finite_ranges USING (dataset_run_id, ticker, feature)
