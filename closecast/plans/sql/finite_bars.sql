-- The stored bars with NaN and the infinities as null.
SELECT ticker, bar_date,
       IF(isfinite(open_price), open_price, NULL) AS open_price,
       IF(isfinite(high_price), high_price, NULL) AS high_price,
       IF(isfinite(low_price), low_price, NULL) AS low_price,
       IF(isfinite(close_price), close_price, NULL) AS close_price,
       IF(isfinite(volume), volume, NULL) AS volume,
       IF(isfinite(dividends), dividends, NULL) AS dividends,
       IF(isfinite(stock_splits), stock_splits, NULL) AS stock_splits
FROM daily_bars
