-- The listed tickers' predictions from 2025-01-01 through 2025-03-13.
SELECT ticker, target_date, (row_number() OVER (PARTITION BY ticker ORDER BY target_date))::INT AS point_no,
       predicted_price
FROM finite_predictions
WHERE target_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-13' AND ticker IN (SELECT upper(ticker) FROM watchlist)
