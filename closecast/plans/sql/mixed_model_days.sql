-- The days on which a basket's predictions do not name exactly one run.
SELECT basket_id, target_date, list_sort(list_distinct(list(nullif(model_run_id, '')))) AS run_ids,
       run_ids[1] AS chosen_run_id, count(*) AS n_predicted,
       count(*) FILTER (coalesce(model_run_id, '') = '') AS n_unattributed
FROM basket_members JOIN predictions USING (ticker)
GROUP BY basket_id, target_date HAVING len(run_ids) != 1
