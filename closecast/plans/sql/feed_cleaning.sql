-- Every distinct feed row, typed.
SELECT * EXCLUDE (fetched_at) FROM typed_feed
