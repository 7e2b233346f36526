-- What to download for each listed ticker on 2025-03-13.
SELECT ticker, max(bar_date) AS last_date,
       CASE WHEN last_date IS NULL THEN 'full'
            WHEN last_date >= DATE '2025-03-13' THEN 'skip' ELSE 'incremental' END AS fetch_mode,
       CASE fetch_mode WHEN 'full' THEN DATE '2022-03-13' WHEN 'incremental' THEN last_date + 1 END AS start_date
FROM (SELECT DISTINCT ticker FROM watchlist) LEFT JOIN daily_bars USING (ticker)
GROUP BY ticker
