-- Two exponential averages, the MACD line and the relative strength after every trade.
WITH RECURSIVE trades AS (
    SELECT *, row_number() OVER w AS n, price - lag(price) OVER w AS change
    FROM valid_ticks WINDOW w AS (PARTITION BY ticker ORDER BY traded_at, tick_id)
), levels AS (
    SELECT ticker, n, price AS s12, price AS s26, price AS s50, price AS s200, 0::DOUBLE AS gain, 0::DOUBLE AS loss
    FROM trades WHERE n = 1
    UNION ALL
    SELECT t.ticker, t.n, (11 * s12 + 2 * price) / 13, (25 * s26 + 2 * price) / 27, (49 * s50 + 2 * price) / 51,
           (199 * s200 + 2 * price) / 201, (13 * gain + greatest(change, 0)) / 14, (13 * loss + greatest(-change, 0)) / 14
    FROM levels p JOIN trades t ON t.ticker = p.ticker AND t.n = p.n + 1
)
SELECT tick_id, ticker, traded_at, IF(n >= 50, s50, NULL) AS ema_50, IF(n >= 200, s200, NULL) AS ema_200,
       IF(n >= 26, s12 - s26, NULL) AS macd, IF(n >= 14, IF(loss = 0, 100, 100 - 100 / (1 + gain / loss)), NULL) AS rsi
FROM trades JOIN levels USING (ticker, n)
