-- The points of every chart's two lines.
WITH forecasts AS (
    SELECT * FROM latest_prediction_table WHERE predicted_price IS NOT NULL
), points AS (
    SELECT ticker, 'actual' AS series, bar_date AS point_date, close_price AS price FROM chart_closes
    UNION ALL
    SELECT ticker, 'predicted', max(bar_date), arg_max(close_price, bar_date)
    FROM chart_closes SEMI JOIN forecasts USING (ticker) GROUP BY ticker
    UNION ALL
    SELECT ticker, 'predicted', target_date, predicted_price FROM forecasts
)
SELECT ticker, series, (row_number() OVER (PARTITION BY ticker, series ORDER BY point_date) - 1)::INT AS point_no,
       point_date, price
FROM points WHERE ticker = upper(ticker)
