-- uses: raw_orders, feed_orders
WITH orders AS (
    SELECT order_date, order_value, bool_or(NOT from_feed) AS was_stored,
        count(*) FILTER (from_feed) AS deliveries
    FROM (SELECT *, false AS from_feed FROM raw_orders UNION ALL SELECT *, true FROM feed_orders)
    GROUP BY customer_id, order_date, order_value, product_category, is_return, channel
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
    count(*) FILTER (was_stored) AS rows_before,
    sum(deliveries)::BIGINT AS feed_rows,
    count(*) FILTER (NOT was_stored) AS rows_added,
    count(*) AS rows_after,
    coalesce(sum(order_value), 0) AS value_after
FROM orders
GROUP BY order_month
