-- One row per bar and feature: its value, its nearest value so far, and its value after filling.
SELECT *, last_value(value IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS carried,
       coalesce(carried, first_value(value IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
           AS filled
FROM indicator_table UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (ticker, bar_date))))
WINDOW w AS (PARTITION BY ticker, feature ORDER BY bar_date)
