-- The long-memory indicators on each ticker's last bar, from all its bars and from the newest 245.
SELECT ticker, feature AS indicator, bar_date, max(full_value) AS full_value, max(window_value) AS window_value
FROM (
    SELECT ticker, feature, bar_date, value AS full_value FROM feature_values
    UNION ALL BY NAME
    SELECT ticker, feature, bar_date, value AS window_value FROM feature_values(latest_bar_window)
)
GROUP BY ticker, feature, bar_date
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker) AND list_contains(
    ['ema_50', 'ema_200', 'rsi', 'macd', 'atr', 'obv', 'adx', 'psar', 'force_index', 'di_positive', 'di_negative'],
    feature)
