-- The 13-bar exponential average of price change times volume.
WITH RECURSIVE forces AS (
    SELECT ticker, bar_date, strength, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS n
    FROM (
        SELECT *, (close_price - lag(close_price) OVER (PARTITION BY ticker ORDER BY bar_date)) * volume AS strength
        FROM finite_bars
    )
    WHERE strength IS NOT NULL
), levels AS (
    SELECT ticker, bar_date, n, strength AS level FROM forces WHERE n = 1
    UNION ALL
    SELECT b.ticker, b.bar_date, b.n, (6 * level + strength) / 7
    FROM levels p JOIN forces b ON b.ticker = p.ticker AND b.n = p.n + 1
)
SELECT ticker, bar_date, IF(n >= 13, level, NULL) AS force_index
FROM finite_bars LEFT JOIN levels USING (ticker, bar_date)
