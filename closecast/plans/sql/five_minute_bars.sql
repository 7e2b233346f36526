-- One bar per ticker and five minutes of trading, shaped like a daily bar.
SELECT ticker, time_bucket(INTERVAL 5 MINUTES, m.bar_date) AS bar_date, arg_min(open_price, m.bar_date) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, m.bar_date) AS close_price,
       sum(volume) AS volume, 0::DOUBLE AS dividends, 0::DOUBLE AS stock_splits
FROM minute_bars m GROUP BY 1, 2
