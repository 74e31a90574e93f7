-- uses: raw_orders, feed_orders
FROM raw_orders UNION ALL FROM feed_orders
