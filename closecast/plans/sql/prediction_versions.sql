-- For each day and ticker, its winning write or else its stored prediction.
SELECT *, bool_or(write_id IS NULL) OVER (PARTITION BY target_date, ticker) AS was_stored
FROM (
    SELECT * FROM predictions
    UNION ALL BY NAME
    SELECT * FROM prediction_writes WHERE target_date IS NOT NULL AND ticker IS NOT NULL
)
QUALIFY row_number()
    OVER (PARTITION BY target_date, ticker ORDER BY write_id IS NULL, logged_at DESC, write_id DESC) = 1
