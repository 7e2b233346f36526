-- Each distinct feed row with its date and its numbers read strictly.
WITH texts AS (
    SELECT DISTINCT feed_id, ticker, fetched_at, left(bar_time, 10) AS day,
           [open_price, high_price, low_price, close_price, volume, dividends, stock_splits] AS raw
    FROM bar_feed
), typed AS (
    SELECT *,
           IF(regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001', try_cast(day AS DATE), NULL) AS bar_date,
           [IF(regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(x AS DOUBLE)),
               try_cast(x AS DOUBLE), NULL) FOR x IN raw] AS v
    FROM texts
)
SELECT feed_id, ticker, bar_date,
       v[1] AS open_price, v[2] AS high_price, v[3] AS low_price, v[4] AS close_price,
       v[5] AS volume, v[6] AS dividends, v[7] AS stock_splits,
       (list_count(raw) - list_count(v))::INT AS n_unreadable,
       CASE WHEN coalesce(ticker, '') = '' THEN 'no_ticker' WHEN bar_date IS NULL THEN 'bad_date' END AS reject_reason,
       fetched_at
FROM typed
