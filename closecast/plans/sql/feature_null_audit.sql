-- The nulls of each ticker's features, by how they would be filled.
SELECT ticker, feature, count(*) AS n_bars, count(*) - count(value) AS n_null,
       count(carried) - count(value) AS n_forward, count(filled) - count(carried) AS n_backward,
       count(*) - count(filled) AS n_unfilled, min(bar_date) FILTER (value IS NOT NULL) AS first_value_date
FROM feature_values GROUP BY ticker, feature
