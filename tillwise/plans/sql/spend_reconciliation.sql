-- uses: raw_orders, clean_customers, order_value_fences
WITH fates AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
        coalesce(order_value, 0) AS amount,
        least(abs(amount), (SELECT upper_fence FROM order_value_fences)) AS capped,
        CASE WHEN row_number() OVER (PARTITION BY
                customer_id, order_date, order_value, product_category, is_return, channel) > 1
                THEN 'duplicate'
            WHEN order_value IS NULL THEN 'missing'
            WHEN customer_id IN (SELECT customer_id FROM clean_customers) THEN 'clean'
            ELSE 'orphan' END AS fate
    FROM raw_orders
)
SELECT order_month,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
    count(*) FILTER (fate = 'missing') AS missing_value_rows,
    count(*) FILTER (fate = 'orphan') AS orphan_rows,
    count(*) FILTER (fate = 'clean') AS clean_rows,
    sum(amount) AS raw_value,
    sum(if(fate = 'duplicate', amount, 0)) AS duplicate_value,
    sum(if(fate <> 'duplicate' AND amount < 0, -2 * amount, 0)) AS sign_correction,
    sum(if(fate = 'orphan', abs(amount), 0)) AS orphan_value,
    sum(if(fate = 'clean', abs(amount) - capped, 0)) AS capped_value,
    sum(if(fate = 'clean', capped, 0)) AS clean_value
FROM fates
GROUP BY order_month
