-- The merged bars with the delivery that each came from.
SELECT merged.* EXCLUDE (first_fetched_at, origin), feed_id
FROM bar_upsert merged LEFT JOIN newest_deliveries USING (ticker, bar_date)
