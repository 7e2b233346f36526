-- A simple average, an exponential average and the on-balance volume after every trade.
WITH RECURSIVE trades AS (
    SELECT *, row_number() OVER w AS n, avg(price) OVER (w ROWS 49 PRECEDING) AS mean_price,
           IF(price < lag(price) OVER w, -quantity, quantity) AS added
    FROM valid_ticks WINDOW w AS (PARTITION BY ticker ORDER BY traded_at, tick_id)
), levels AS (
    SELECT ticker, n, price AS level FROM trades WHERE n = 1
    UNION ALL
    SELECT t.ticker, t.n, (199 * level + 2 * price) / 201
    FROM levels p JOIN trades t ON t.ticker = p.ticker AND t.n = p.n + 1
)
SELECT tick_id, ticker, traded_at, IF(n >= 50, mean_price, NULL) AS sma_50, IF(n >= 200, level, NULL) AS ema_200,
       (sum(added) OVER (PARTITION BY ticker ORDER BY n))::BIGINT AS obv
FROM trades JOIN levels USING (ticker, n)
