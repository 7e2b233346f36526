-- The last accepted delivery of each bar.
SELECT * EXCLUDE (n_unreadable, reject_reason), min(fetched_at) OVER (PARTITION BY ticker, bar_date) AS first_fetched_at
FROM typed_feed
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, feed_id DESC) = 1
