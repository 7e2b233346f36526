-- One bar per ticker and hour, from the trades that arrived within a day.
SELECT ticker, date_trunc('hour', traded_at) AS bar_start, first(price ORDER BY traded_at, tick_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY traded_at, tick_id) AS close_price,
       sum(quantity)::BIGINT AS volume, count(*) AS n_ticks
FROM valid_ticks WHERE received_at <= traded_at + INTERVAL 24 HOURS GROUP BY ALL
