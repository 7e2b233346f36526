-- Each close x with the next close y, numbered from 1.
SELECT ticker, bar_date, n - 1 AS pair_no, max(n) OVER (PARTITION BY ticker) - 1 AS n_pairs,
       lag(close_price) OVER (PARTITION BY ticker ORDER BY n) AS x, close_price AS y
FROM numbered_closes QUALIFY x IS NOT NULL
