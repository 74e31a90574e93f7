-- uses: distinct_orders, clean_customers
SELECT customer_id,
    CASE WHEN customer_id IS NULL THEN 'no_id'
        WHEN customer_id IN (SELECT customer_id FROM raw_customers) THEN 'invalid_age'
        ELSE 'unknown_customer' END AS reason,
    count(*) AS order_count,
    sum(abs(order_value)) AS lost_value,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM distinct_orders ANTI JOIN clean_customers USING (customer_id)
WHERE order_value IS NOT NULL
GROUP BY customer_id
