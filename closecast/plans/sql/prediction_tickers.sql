-- The predicted tickers in sorted order.
SELECT ticker, row_number() OVER (ORDER BY ticker) AS sort_no FROM predictions GROUP BY ticker
