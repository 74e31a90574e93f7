-- One row per customer and non-null candidate feature.
-- uses: customer_features
SELECT customer_id, feature, value::DOUBLE AS value
FROM customer_features
UNPIVOT (value FOR feature IN (
    recency_days, frequency, monetary_total, avg_order_value, median_order_value, order_value_std,
    tenure_months, distinct_categories_purchased, return_rate, orders_per_tenure_month,
    spend_per_tenure_month, engagement_score, support_tickets_12m, avg_satisfaction_score))
