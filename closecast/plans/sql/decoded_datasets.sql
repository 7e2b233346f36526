-- The dataset runs with their JSON lists decoded, where those are lists of strings. DuckDB by itself would let a
-- trailing comma pass.
WITH parsed AS (
    SELECT *, [IF(regexp_matches(t, ',\s*\]\s*$'), NULL, try_cast(t AS JSON))
               FOR t IN [feature_columns_json, tickers_json]] AS texts
    FROM dataset_runs
), decoded AS (
    SELECT *, [IF(json_type(t) = 'ARRAY' AND len([k FOR k IN json_type(t, '$[*]') IF k != 'VARCHAR']) = 0,
                  json_extract_string(t, '$[*]'), NULL) FOR t IN texts] AS lists
    FROM parsed
)
SELECT dataset_run_id, basket_id, processed_at, scaler_tickers, lists[1] AS features, lists[2] AS tickers FROM decoded
