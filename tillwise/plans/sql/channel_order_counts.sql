-- uses: clean_customers, clean_transactions
WITH counts AS (
    SELECT customer_id, 'orders_via_' || replace(lower(channel), ' ', '_') AS column_name,
        count(*) AS orders
    FROM clean_transactions GROUP BY ALL
), grid AS (
    SELECT customer_id, unnest((SELECT list(DISTINCT column_name) FROM counts)) AS column_name
    FROM clean_customers
)
SELECT customer_id, column_name, coalesce(orders, 0) AS order_count
FROM grid LEFT JOIN counts USING (customer_id, column_name)
