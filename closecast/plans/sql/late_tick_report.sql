-- How each ticker's trades arrive.
WITH arrivals AS (
    SELECT *, epoch_us(received_at) - epoch_us(traded_at) AS delay,
           traded_at < max(traded_at) OVER (PARTITION BY ticker ORDER BY received_at, tick_id) AS overtaken
    FROM (
        SELECT tick_id, ticker, traded_at, received_at, count(*) AS copies
        FROM trade_ticks WHERE ticker IS NOT NULL AND traded_at IS NOT NULL GROUP BY ALL
    )
)
SELECT ticker, sum(copies)::BIGINT AS n_rows, count(*) AS n_ticks, count(*) FILTER (overtaken) AS n_out_of_order,
       count(*) FILTER (delay > 86400000000) AS n_too_late, max(delay) AS max_delay_micros
FROM arrivals GROUP BY ticker
