-- uses: clean_customers, clean_transactions
WITH month_ends AS (
    SELECT last_day(DATE '2024-01-01' + to_months(step::INT)) AS snapshot_date
    FROM range(13) steps(step)
)
SELECT snapshot_date, c.customer_id,
    (snapshot_date - coalesce(max(order_date), signup_date))::INT AS recency_days,
    count(order_date) AS frequency,
    coalesce(sum(order_value_capped), 0) AS monetary_total,
    (frequency = 0)::INT AS never_purchased_flag
FROM month_ends
JOIN clean_customers c ON signup_date <= snapshot_date
LEFT JOIN clean_transactions t ON t.customer_id = c.customer_id AND order_date <= snapshot_date
GROUP BY snapshot_date, c.customer_id, signup_date
