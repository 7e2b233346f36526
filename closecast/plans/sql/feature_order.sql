-- The 35 features with their positions.
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS position
FROM (
    SELECT ['open_price', 'high_price', 'low_price', 'close_price', 'volume', 'dividends', 'stock_splits',
            'ema_50', 'ema_200', 'rsi', 'macd', 'bb_high', 'bb_low', 'atr', 'obv', 'mfi', 'adx', 'sma_50', 'vwap',
            'psar', 'stochastic_k', 'stochastic_d', 'cci', 'williams_r', 'donchian_high', 'donchian_low',
            'keltner_high', 'keltner_low', 'log_return', 'price_rate_of_change', 'volume_sma',
            'chaikin_money_flow', 'force_index', 'di_positive', 'di_negative'] AS names
)
