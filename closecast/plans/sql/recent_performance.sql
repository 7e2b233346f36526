-- The scored predictions of the 30 days up to 2025-03-13.
SELECT ticker, target_date, (row_number() OVER (PARTITION BY ticker ORDER BY target_date DESC))::INT AS recency,
       * EXCLUDE (ticker, target_date)
FROM prediction_scoring WHERE target_date BETWEEN DATE '2025-02-11' AND DATE '2025-03-13'
