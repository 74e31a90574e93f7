-- The six order columns of the feed, with NaN as null.
SELECT * EXCLUDE (feed_no, received_at) REPLACE (if(isnan(order_value), NULL, order_value) AS order_value)
FROM transaction_feed
