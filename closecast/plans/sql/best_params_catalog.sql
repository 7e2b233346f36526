-- The saved network settings of each dataset run.
WITH checked AS (
    SELECT *, try_cast(best_params_json AS JSON) AS p,
           list_bool_and([coalesce(json_type(p, k) IN ('BIGINT', 'UBIGINT')
                                   AND try_cast(p ->> k AS INT) IS NOT NULL, false)
                          FOR k IN ['$.batch_size', '$.hidden_size', '$.num_layers']])
           AND list_bool_and([coalesce(json_type(p, k) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                       AND isfinite(try_cast(p ->> k AS DOUBLE)), false)
                              FOR k IN ['$.dropout_rate', '$.learning_rate']]) AS ok
    FROM dataset_runs
)
SELECT dataset_run_id, IF(best_params_json IS NULL, 'missing', IF(ok, 'ok', 'invalid')) AS params_state,
       (q ->> 'batch_size')::INT AS batch_size, (q ->> 'hidden_size')::INT AS hidden_size,
       (q ->> 'num_layers')::INT AS num_layers, (q ->> 'dropout_rate')::DOUBLE AS dropout_rate,
       (q ->> 'learning_rate')::DOUBLE AS learning_rate,
       IF(ok, coalesce(q ->> 'model_type', 'lstm'), NULL) AS model_type
FROM (SELECT *, IF(ok, p, NULL) AS q FROM checked)
