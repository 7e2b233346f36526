-- The 14-bar directional indicators and the average directional index.
WITH RECURSIVE moves AS (
    SELECT ticker, n, true_range,
           IF(rise > 0 AND rise > fall, rise, 0) AS up, IF(fall > 0 AND fall > rise, fall, 0) AS down
    FROM (SELECT *, high_price - high_1 AS rise, low_1 - low_price AS fall FROM numbered_ranges WHERE n >= 1)
), sums AS (
    SELECT ticker, 14::BIGINT AS n, sum(up) AS ups, sum(down) AS downs, sum(true_range) AS ranges
    FROM moves WHERE n <= 14 GROUP BY ticker
    UNION ALL
    SELECT b.ticker, b.n, ups * 13 / 14 + up, downs * 13 / 14 + down, ranges * 13 / 14 + true_range
    FROM sums p JOIN moves b ON b.ticker = p.ticker AND b.n = p.n + 1
), shares AS (
    SELECT ticker, n, IF(ranges = 0, 0, 100 * ups / ranges) AS plus, IF(ranges = 0, 0, 100 * downs / ranges) AS minus,
           IF(plus + minus = 0, 0, 100 * abs(plus - minus) / (plus + minus)) AS dx
    FROM sums
), levels AS (
    SELECT ticker, 27::BIGINT AS n, avg(dx) AS level FROM shares WHERE n <= 27 GROUP BY ticker
    UNION ALL
    SELECT b.ticker, b.n, (13 * level + dx) / 14 FROM levels p JOIN shares b ON b.ticker = p.ticker AND b.n = p.n + 1
)
SELECT ticker, bar_date, IF(n <= 14, 0, plus) AS di_positive, IF(n <= 14, 0, minus) AS di_negative,
       IF(n <= 26, 0, level) AS adx
FROM finite_bars LEFT JOIN numbered_ranges USING (ticker, bar_date)
LEFT JOIN shares USING (ticker, n) LEFT JOIN levels USING (ticker, n)
