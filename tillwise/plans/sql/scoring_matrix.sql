-- uses: scaled_values
SELECT * FROM scaled_values
PIVOT (min(value) FOR feature IN (
    'recency_days', 'frequency', 'monetary_total', 'avg_order_value',
    'distinct_categories_purchased', 'return_rate', 'tenure_months', 'orders_per_tenure_month',
    'spend_per_tenure_month', 'engagement_score'))
