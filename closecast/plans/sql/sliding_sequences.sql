-- Every 30 consecutive filled bars, labelled with the close two bars after the last.
SELECT ticker, (row_number() OVER w - 1)::INT AS sample_no,
       bar_date AS first_date, lead(bar_date, 29) OVER w AS last_date,
       list(close_price) OVER (w ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS closes,
       list(volume) OVER (w ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING) AS volumes,
       lead(bar_date, 31) OVER w AS label_date, lead(close_price, 31) OVER w AS label_price
FROM gap_fill WHERE close_price IS NOT NULL AND volume IS NOT NULL
WINDOW w AS (PARTITION BY ticker ORDER BY bar_date)
QUALIFY label_date IS NOT NULL
