-- The 14-bar average true range.
WITH RECURSIVE levels AS (
    SELECT ticker, 13::BIGINT AS n, avg(true_range) AS level FROM numbered_ranges WHERE n <= 13 GROUP BY ticker
    UNION ALL
    SELECT b.ticker, b.n, (13 * level + true_range) / 14
    FROM levels p JOIN numbered_ranges b ON b.ticker = p.ticker AND b.n = p.n + 1
)
SELECT ticker, bar_date, IF(n < 13, 0, level) AS atr
FROM finite_bars LEFT JOIN numbered_ranges USING (ticker, bar_date) LEFT JOIN levels USING (ticker, n)
