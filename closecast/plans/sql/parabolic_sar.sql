-- The parabolic stop-and-reverse level.
WITH RECURSIVE stops AS (
    SELECT ticker, n, close_price AS stop, true AS rising, 0.02::DOUBLE AS factor, high_1 AS extreme
    FROM numbered_ranges WHERE n = 1
    UNION ALL
    SELECT ticker, n,
           CASE WHEN reverses THEN extreme
                WHEN rising THEN IF(low_2 < candidate, low_2, IF(low_1 < candidate, low_1, candidate))
                ELSE IF(high_2 > candidate, high_2, IF(high_1 > candidate, high_1, candidate)) END,
           rising != reverses,
           CASE WHEN reverses THEN 0.02::DOUBLE WHEN extends THEN least(factor + 0.02::DOUBLE, 0.2) ELSE factor END,
           IF(reverses OR extends, IF(rising != reverses, high_price, low_price), extreme)
    FROM (
        SELECT b.*, rising, factor, extreme, stop + factor * (extreme - stop) AS candidate,
               IF(rising, low_price < candidate, high_price > candidate) AS reverses,
               IF(rising, high_price > extreme, low_price < extreme) AS extends
        FROM stops p JOIN numbered_ranges b ON b.ticker = p.ticker AND b.n = p.n + 1
    )
)
SELECT ticker, bar_date, IF(n = 0, r.close_price, stop) AS psar
FROM finite_bars LEFT JOIN numbered_ranges r USING (ticker, bar_date) LEFT JOIN stops USING (ticker, n)
