-- Each basket's dataset shape and its 80/20 split.
WITH shapes AS (
    SELECT basket_id, count(DISTINCT ticker) AS n_tickers, count(DISTINCT bar_date) AS n_steps,
           list_sort(list(DISTINCT bar_date)) AS dates
    FROM (SELECT DISTINCT basket_id FROM watchlist) LEFT JOIN dataset_values USING (basket_id)
    GROUP BY basket_id
)
SELECT basket_id, n_tickers, n_steps, n_steps * 8 // 10 AS train_steps, n_steps - train_steps AS test_steps,
       dates[train_steps] AS last_train_date, dates[train_steps + 1] AS first_test_date,
       greatest(train_steps - 30, 0) AS train_samples, greatest(test_steps - 30, 0) AS test_samples,
       train_samples > 0 AS trainable
FROM shapes
