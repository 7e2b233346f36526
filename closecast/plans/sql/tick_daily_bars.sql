-- One bar per ticker and day of trading.
SELECT ticker, traded_at::DATE AS bar_date, first(price ORDER BY traded_at, tick_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY traded_at, tick_id) AS close_price,
       sum(quantity)::BIGINT AS volume, count(*) AS n_ticks
FROM valid_ticks GROUP BY ALL
