-- The closes among the 14 bars before each ticker's newest prediction.
SELECT ticker, bar_date, close_price
FROM finite_bars JOIN latest_prediction_table USING (ticker)
WHERE bar_date < target_date
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) <= 14 AND close_price IS NOT NULL
