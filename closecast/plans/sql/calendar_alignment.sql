-- Each basket's filled bars on the dates of all its members.
WITH grid AS (
    SELECT basket_id, ticker, bar_date, greatest(bar_date, first_date) AS lookup_date
    FROM (SELECT DISTINCT basket_id, bar_date FROM basket_members JOIN daily_bars USING (ticker))
    JOIN basket_members USING (basket_id)
    JOIN (SELECT ticker, min(bar_date) AS first_date FROM daily_bars GROUP BY ticker) USING (ticker)
)
SELECT basket_id, g.ticker, g.bar_date,
       (dense_rank() OVER (PARTITION BY basket_id ORDER BY g.bar_date) - 1)::INT AS step_no,
       b.bar_date = g.bar_date AS observed, b.* EXCLUDE (ticker, bar_date, n_filled)
FROM grid g ASOF JOIN gap_fill b ON b.ticker = g.ticker AND g.lookup_date >= b.bar_date
QUALIFY bool_and(list_count([open_price, high_price, low_price, close_price, volume, dividends, stock_splits]) = 7)
    OVER (PARTITION BY basket_id, g.bar_date)
