-- Exponential averages of the close with spans 50 and 200, and the difference of spans 12 and 26.
WITH RECURSIVE levels AS (
    SELECT ticker, bar_date, n, close_price AS e12, close_price AS e26, close_price AS e50, close_price AS e200
    FROM numbered_closes WHERE n = 1
    UNION ALL
    SELECT b.ticker, b.bar_date, b.n,
           (1 - 2 / 13) * e12 + 2 / 13 * close_price, (1 - 2 / 27) * e26 + 2 / 27 * close_price,
           (1 - 2 / 51) * e50 + 2 / 51 * close_price, (1 - 2 / 201) * e200 + 2 / 201 * close_price
    FROM levels p JOIN numbered_closes b ON b.ticker = p.ticker AND b.n = p.n + 1
)
SELECT ticker, bar_date, IF(n >= 50, e50, NULL) AS ema_50, IF(n >= 200, e200, NULL) AS ema_200,
       IF(n >= 26, e12 - e26, NULL) AS macd
FROM finite_bars LEFT JOIN levels USING (ticker, bar_date)
