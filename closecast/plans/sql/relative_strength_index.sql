-- The 14-bar relative strength index.
WITH RECURSIVE levels AS (
    SELECT ticker, bar_date, n, 0::DOUBLE AS gain, 0::DOUBLE AS loss FROM numbered_closes WHERE n = 1
    UNION ALL
    SELECT b.ticker, b.bar_date, b.n, (13 * gain + greatest(change, 0)) / 14, (13 * loss + greatest(-change, 0)) / 14
    FROM levels p JOIN numbered_closes b ON b.ticker = p.ticker AND b.n = p.n + 1
)
SELECT ticker, bar_date, IF(n >= 14, IF(loss = 0, 100, 100 - 100 / (1 + gain / loss)), NULL) AS rsi
FROM finite_bars LEFT JOIN levels USING (ticker, bar_date)
