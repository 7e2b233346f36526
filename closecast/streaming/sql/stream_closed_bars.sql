-- The bars of five minutes and of one day that some timely trade is a day past the end of.
WITH timely AS (
    SELECT *, unnest([5, 1440]) AS interval_minutes FROM valid_ticks
    WHERE received_at BETWEEN traded_at AND traded_at + INTERVAL 24 HOURS
)
SELECT interval_minutes, ticker, time_bucket(to_minutes(interval_minutes), traded_at) AS bar_start,
       first(price ORDER BY traded_at, tick_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY traded_at, tick_id) AS close_price, sum(quantity)::BIGINT AS volume, count(*) AS n_ticks
FROM timely
WHERE bar_start + to_minutes(interval_minutes) + INTERVAL 24 HOURS <= (SELECT max(traded_at) FROM timely)
GROUP BY ALL
