-- The absolute correlation of every pair of features on each basket's first ticker with bars.
WITH leads AS (
    SELECT basket_id, arg_min(ticker, list_pos) AS ticker
    FROM watchlist SEMI JOIN daily_bars USING (ticker) GROUP BY ALL
), cells AS (
    SELECT ticker, bar_date, feature, position, value
    FROM feature_values JOIN feature_order USING (feature) SEMI JOIN leads USING (ticker)
), pairs AS (
    SELECT ticker, a.feature AS feature_a, b.feature AS feature_b,
           a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM cells a JOIN cells b USING (ticker, bar_date) WHERE a.position < b.position
), coefficients AS (
    SELECT ticker, feature_a, feature_b, count(x) AS n_pairs,
           IF(min(x) < max(x) AND min(y) < max(y), least(abs(corr(x, y)), 1), NULL) AS abs_corr
    FROM pairs GROUP BY ticker, feature_a, feature_b
)
SELECT basket_id, feature_a, feature_b, ticker, n_pairs, abs_corr FROM leads JOIN coefficients USING (ticker)
