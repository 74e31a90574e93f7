-- uses: clean_transactions, snapshot
WITH favourites AS (
    SELECT customer_id, product_category AS favourite
    FROM clean_transactions
    WHERE product_category IS NOT NULL
    GROUP BY customer_id, product_category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_category) = 1
)
SELECT customer_id,
    ((FROM snapshot) - max(order_date))::INT AS recency_days,
    count(*) AS frequency,
    fsum(order_value_capped) AS monetary_total,
    monetary_total / frequency AS avg_order_value,
    median(order_value_capped) AS median_order_value,
    coalesce(stddev_samp(order_value_capped), 0) AS order_value_std,
    (max(order_date) - min(order_date))::INT AS active_span_days,
    count(DISTINCT product_category) AS distinct_categories_purchased,
    avg(is_return::INT) AS return_rate,
    coalesce(min(favourite), 'None') AS favourite_category
FROM clean_transactions LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id
