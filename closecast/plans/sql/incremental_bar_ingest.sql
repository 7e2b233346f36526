-- The delivered bars that the fetch plan asks for.
SELECT ticker, bar_date, open_price, high_price, low_price, close_price, volume, dividends, stock_splits, fetch_mode
FROM newest_deliveries JOIN fetch_plan USING (ticker)
WHERE bar_date BETWEEN start_date AND DATE '2025-03-13'
