-- Each basket's ten most correlated pairs above 0.9.
SELECT basket_id,
       (row_number() OVER (PARTITION BY basket_id ORDER BY round(abs_corr, 9) DESC, a.position, b.position))::INT
           AS rank_no,
       feature_a, feature_b, abs_corr
FROM feature_correlation JOIN feature_order a ON a.feature = feature_a JOIN feature_order b ON b.feature = feature_b
WHERE abs_corr > 0.9
QUALIFY rank_no <= 10
