-- The aligned datasets, one row per basket, ticker, step and feature or target.
WITH labelled AS (
    SELECT ticker, bar_date, feature, filled AS value FROM feature_values
    UNION ALL
    SELECT ticker, bar_date, 'target', lead(filled) OVER (PARTITION BY ticker ORDER BY bar_date)
    FROM feature_values WHERE feature = 'close_price'
), remaining AS (
    SELECT ticker, bar_date FROM daily_bars QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) > 2
), usable AS (
    SELECT basket_id, ticker, first_date,
           (row_number() OVER (PARTITION BY basket_id ORDER BY list_pos) - 1)::INT AS ticker_idx
    FROM basket_members
    JOIN (
        SELECT ticker, min(bar_date) AS first_date, count(filled) = count(*) AS complete
        FROM feature_values GROUP BY ALL
    ) USING (ticker)
    QUALIFY bool_and(complete) OVER (PARTITION BY basket_id)
), steps AS (
    SELECT basket_id, bar_date, (row_number() OVER (PARTITION BY basket_id ORDER BY bar_date) - 1)::INT AS step_no
    FROM (SELECT DISTINCT basket_id, bar_date FROM usable JOIN remaining USING (ticker))
), sources AS (
    SELECT g.*, r.bar_date AS source_date
    FROM (SELECT *, greatest(bar_date, first_date) AS lookup_date FROM usable JOIN steps USING (basket_id)) g
    ASOF JOIN remaining r ON r.ticker = g.ticker AND g.lookup_date >= r.bar_date
)
SELECT basket_id, s.ticker, s.bar_date, ticker_idx, step_no, feature, value
FROM sources s JOIN labelled l ON l.ticker = s.ticker AND l.bar_date = s.source_date
