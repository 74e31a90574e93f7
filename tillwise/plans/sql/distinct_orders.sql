-- uses: raw_orders
SELECT customer_id, order_date, order_value, product_category, is_return, channel,
    count(*) AS copies
FROM raw_orders
GROUP BY ALL
