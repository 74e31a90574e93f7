-- The customers after the feed, in the form of the export.
-- uses: customer_master_upsert
SELECT 0 AS row_no, * EXCLUDE (changed_at, feed_no, is_new) FROM customer_master_upsert
