-- The ten scoring features after the Yeo-Johnson transform with fixed exponents.
-- uses: feature_values
SELECT customer_id, feature, exponent::DOUBLE AS lambda_value,
    CASE WHEN exponent IS NULL THEN value
        WHEN value < 0 THEN -(pow(1 - value, 2 - exponent) - 1) / (2 - exponent)
        WHEN exponent = 0 THEN ln(1 + value)
        ELSE (pow(1 + value, exponent) - 1) / exponent END AS value
FROM feature_values
JOIN (VALUES
    ('recency_days', 0.1), ('frequency', 0), ('monetary_total', 0.2), ('avg_order_value', 0.6),
    ('distinct_categories_purchased', NULL), ('return_rate', NULL), ('tenure_months', NULL),
    ('orders_per_tenure_month', -1), ('spend_per_tenure_month', 0.15), ('engagement_score', NULL)
) exponents(feature, exponent) USING (feature)
