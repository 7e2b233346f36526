"""Column names shared across the library."""

BAR_KEY = ("ticker", "bar_date")

BAR_VALUE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "dividends",
    "stock_splits",
)

# Technical indicators, in model input order.
INDICATOR_COLUMNS = (
    "ema_50",
    "ema_200",
    "rsi",
    "macd",
    "bb_high",
    "bb_low",
    "atr",
    "obv",
    "mfi",
    "adx",
    "sma_50",
    "vwap",
    "psar",
    "stochastic_k",
    "stochastic_d",
    "cci",
    "williams_r",
    "donchian_high",
    "donchian_low",
    "keltner_high",
    "keltner_low",
    "log_return",
    "price_rate_of_change",
    "volume_sma",
    "chaikin_money_flow",
    "force_index",
    "di_positive",
    "di_negative",
)

FEATURE_COLUMNS = BAR_VALUE_COLUMNS + INDICATOR_COLUMNS

# The label column. Also the feature name under which the label's scaler range is stored.
TARGET_COLUMN = "target"

# Metadata key on the ticker column that records the number of buckets the rows were written to.
TICKER_BUCKETS = "buckets"

# The column identifying a lot (a small group of one basket's tickers whose time steps are co-located), and the
# metadata key on that column that records the number of partitions the lots are distributed across.
LOT = "lot"
LOT_PARTITIONS = "partitions"
