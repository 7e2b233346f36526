-- The merged bars of every listed ticker, numbered from the oldest.
SELECT ticker, bar_date, (row_number() OVER (PARTITION BY ticker ORDER BY bar_date) - 1)::INT AS bar_no,
       open_price, high_price, low_price, close_price, volume, dividends, stock_splits
FROM bar_upsert WHERE ticker IN (SELECT ticker FROM watchlist)
