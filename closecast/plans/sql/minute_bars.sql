-- One bar per ticker and minute of trading, shaped like a daily bar.
SELECT ticker, date_trunc('minute', traded_at) AS bar_date, first(price ORDER BY traded_at, tick_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY traded_at, tick_id) AS close_price,
       sum(quantity)::DOUBLE AS volume, 0::DOUBLE AS dividends, 0::DOUBLE AS stock_splits,
       sum(quantity)::BIGINT AS shares, count(*) AS n_ticks
FROM valid_ticks GROUP BY ALL
