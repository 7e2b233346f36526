-- Whether each feature repeats an earlier one.
WITH repeats AS (
    SELECT basket_id, feature_b AS feature, arg_min(feature_a, position) AS correlated_with
    FROM feature_correlation JOIN feature_order ON feature = feature_a WHERE abs_corr > 0.9
    GROUP BY basket_id, feature_b
)
SELECT basket_id, feature, correlated_with, correlated_with IS NULL OR feature = 'close_price' AS kept
FROM (SELECT DISTINCT basket_id, unnest([feature_a, feature_b]) AS feature FROM feature_correlation)
LEFT JOIN repeats USING (basket_id, feature)
