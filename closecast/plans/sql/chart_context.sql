-- The chart payload of every listed or predicted ticker.
SELECT ticker, target_date AS prediction_date, predicted_price,
       coalesce(dates, []) AS history_dates, coalesce(closes, []) AS history_closes
FROM (SELECT upper(ticker) AS ticker FROM watchlist UNION SELECT upper(ticker) FROM predictions)
LEFT JOIN latest_prediction_table USING (ticker)
LEFT JOIN (
    SELECT ticker, list(bar_date::VARCHAR ORDER BY bar_date) AS dates, list(close_price ORDER BY bar_date) AS closes
    FROM chart_closes GROUP BY ticker
) USING (ticker)
