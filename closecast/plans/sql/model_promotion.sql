-- Each basket's newest run against its live model.
WITH compared AS (
    SELECT c.basket_id, c.model_run_id AS candidate_run_id, c.logged_mape AS candidate_mape,
           p.logged_mape AS production_mape,
           CASE WHEN candidate_mape IS NULL THEN false WHEN production_mape IS NULL THEN true
                ELSE candidate_mape < production_mape AND NOT isnan(production_mape) END AS promote,
           live_version AS old_version
    FROM logged_mapes c
    LEFT JOIN live_versions v ON v.basket_id = c.basket_id LEFT JOIN logged_mapes p ON p.model_run_id = v.model_run_id
    QUALIFY row_number() OVER (PARTITION BY c.basket_id ORDER BY c.started_at DESC, c.model_run_id DESC) = 1
)
SELECT *, coalesce(
    (SELECT max(number) FROM counted_versions v
     WHERE promote AND v.basket_id = compared.basket_id AND v.model_run_id = candidate_run_id),
    old_version) AS new_version
FROM compared
