-- The minute bars with five of the daily indicators.
SELECT ticker, bar_date AS bar_start, b.open_price, b.high_price, b.low_price, b.close_price, shares AS volume, n_ticks,
       sma_50, vwap, ema_200, rsi, atr
FROM indicator_table(minute_bars) JOIN minute_bars b USING (ticker, bar_date)
