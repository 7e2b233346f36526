-- Each ticker's newest 245 bars.
SELECT ticker, bar_date, (row_number() OVER (PARTITION BY ticker ORDER BY bar_date) - 1)::INT AS bar_no,
       open_price, high_price, low_price, close_price, volume, dividends, stock_splits,
       count(*) OVER (PARTITION BY ticker) = 245 AS is_full
FROM (SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) <= 245)
