-- The bar values filled forward and then backward.
WITH cells AS (
    SELECT ticker, bar_date, name, value IS NULL AS was_null,
           coalesce(last_value(value IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING),
                    first_value(value IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS filled
    FROM finite_bars UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (ticker, bar_date))))
    WINDOW w AS (PARTITION BY ticker, name ORDER BY bar_date)
)
SELECT ticker, bar_date,
       max(filled) FILTER (name = 'open_price') AS open_price, max(filled) FILTER (name = 'high_price') AS high_price,
       max(filled) FILTER (name = 'low_price') AS low_price, max(filled) FILTER (name = 'close_price') AS close_price,
       max(filled) FILTER (name = 'volume') AS volume, max(filled) FILTER (name = 'dividends') AS dividends,
       max(filled) FILTER (name = 'stock_splits') AS stock_splits, (count(filled) FILTER (was_null))::INT AS n_filled
FROM cells GROUP BY ticker, bar_date
