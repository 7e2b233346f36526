-- Each ticker's newest value of the recursive indicators.
SELECT ticker, count(*) AS n_bars, max(bar_date) AS last_date, arg_max(ema_50, bar_date) AS ema_50,
       arg_max(ema_200, bar_date) AS ema_200, arg_max(macd, bar_date) AS macd, arg_max(rsi, bar_date) AS rsi,
       arg_max(atr, bar_date) AS atr, arg_max(obv, bar_date) AS obv, arg_max(psar, bar_date) AS psar
FROM indicator_table GROUP BY ticker
