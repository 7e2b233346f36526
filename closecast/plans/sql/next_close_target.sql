-- The complete filled bars with the next bar's close.
SELECT *
FROM (
    SELECT * EXCLUDE (n_filled), lead(close_price) OVER w AS target, lead(bar_date) OVER w AS target_date
    FROM gap_fill WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
)
WHERE COLUMNS(*) IS NOT NULL
