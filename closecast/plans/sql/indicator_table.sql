-- The bar values and all indicators, in feature order.
SELECT b.*, ema_50, ema_200, rsi, macd, bb_high, bb_low, atr, obv, mfi, adx, sma_50, vwap, psar,
       stochastic_k, stochastic_d, cci, williams_r, donchian_high, donchian_low, keltner_high, keltner_low,
       log_return, price_rate_of_change, volume_sma, chaikin_money_flow, force_index, di_positive, di_negative
FROM finite_bars b
JOIN simple_moving_averages USING (ticker, bar_date)
JOIN bollinger_bands USING (ticker, bar_date)
JOIN rolling_vwap USING (ticker, bar_date)
JOIN money_flow_index USING (ticker, bar_date)
JOIN stochastic_oscillator USING (ticker, bar_date)
JOIN commodity_channel_index USING (ticker, bar_date)
JOIN price_channels USING (ticker, bar_date)
JOIN price_returns USING (ticker, bar_date)
JOIN chaikin_money_flow USING (ticker, bar_date)
JOIN on_balance_volume USING (ticker, bar_date)
JOIN exponential_averages USING (ticker, bar_date)
JOIN relative_strength_index USING (ticker, bar_date)
JOIN average_true_range USING (ticker, bar_date)
JOIN directional_movement USING (ticker, bar_date)
JOIN parabolic_sar USING (ticker, bar_date)
JOIN force_index USING (ticker, bar_date)
