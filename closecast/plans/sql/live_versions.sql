-- Each basket's highest version in production.
SELECT basket_id, number AS live_version, model_run_id
FROM counted_versions WHERE alias_name = 'Production'
QUALIFY number = max(number) OVER (PARTITION BY basket_id)
