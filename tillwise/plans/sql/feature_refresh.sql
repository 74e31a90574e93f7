-- uses: merged_customers, combined_orders, next_snapshot
-- repeats: customer_features
WITH raw_customers AS (FROM merged_customers),
    raw_orders AS (FROM combined_orders),
    snapshot AS (FROM next_snapshot)
