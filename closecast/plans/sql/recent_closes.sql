-- Each listed ticker's newest 14 closes up to 2025-03-13.
SELECT ticker, bar_date, (row_number() OVER (PARTITION BY ticker ORDER BY bar_date))::INT AS point_no, close_price
FROM (
    SELECT * FROM finite_bars WHERE bar_date <= DATE '2025-03-13' AND ticker IN (SELECT upper(ticker) FROM watchlist)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) <= 14
)
