-- uses: customer_features
WITH exact AS (
    SELECT segment, count(*) AS customer_count,
        100 * count(*) / sum(count(*)) OVER () AS pct_of_customers,
        coalesce(100 * sum(monetary_total) / nullif(sum(sum(monetary_total)) OVER (), 0), 0)
            AS pct_of_total_monetary,
        avg(recency_days) AS avg_recency_days,
        avg(frequency) AS avg_frequency,
        avg(monetary_total) AS avg_monetary_total,
        avg(avg_order_value) AS avg_avg_order_value,
        avg(median_order_value) AS avg_median_order_value,
        avg(tenure_months) AS avg_tenure_months,
        avg(distinct_categories_purchased) AS avg_distinct_categories_purchased,
        avg(return_rate) AS avg_return_rate,
        avg(engagement_score) AS avg_engagement_score,
        avg(support_tickets_12m) AS avg_support_tickets_12m,
        avg(avg_satisfaction_score) AS avg_avg_satisfaction_score,
        avg(orders_per_tenure_month) AS avg_orders_per_tenure_month,
        avg(spend_per_tenure_month) AS avg_spend_per_tenure_month
    FROM customer_features JOIN segment_labels USING (customer_id)
    GROUP BY segment
)
SELECT segment, customer_count, round_even(round(100 * COLUMNS('^(pct|avg)_'), 6), 0) / 100
FROM exact
