-- The stored bars with every delivery merged in.
SELECT ticker, bar_date, open_price, high_price, low_price, close_price, volume, dividends, stock_splits,
       fetched_at AS first_fetched_at, 'kept' AS origin
FROM daily_bars ANTI JOIN newest_deliveries USING (ticker, bar_date)
UNION ALL
SELECT ticker, bar_date, d.open_price, d.high_price, d.low_price, d.close_price, d.volume, d.dividends, d.stock_splits,
       coalesce(s.fetched_at, d.first_fetched_at), IF(s.bar_id IS NULL, 'inserted', 'updated')
FROM newest_deliveries d LEFT JOIN daily_bars s USING (ticker, bar_date)
