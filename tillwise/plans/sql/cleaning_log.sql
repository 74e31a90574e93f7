-- uses: clean_customers, clean_transactions, order_value_fences, orphan_transactions
WITH versions AS (SELECT DISTINCT * EXCLUDE (row_no) FROM raw_customers)
SELECT 'raw_customer_count' AS entry_name, count(*)::DOUBLE AS entry_value FROM raw_customers
UNION ALL SELECT 'duplicate_customer_rows_removed', count(*) - (SELECT count(*) FROM versions)
    FROM raw_customers
UNION ALL SELECT 'duplicate_customer_ids_collapsed', count(*) - count(DISTINCT customer_id)
    FROM versions
UNION ALL SELECT 'invalid_age_rows_removed', count(*)
    FROM first_records ANTI JOIN clean_customers USING (customer_id)
UNION ALL SELECT 'final_customer_count', count(*) FROM clean_customers
UNION ALL SELECT 'raw_transaction_count', count(*) FROM raw_orders
UNION ALL SELECT 'duplicate_transaction_rows_removed', coalesce(sum(copies - 1), 0)
    FROM distinct_orders
UNION ALL SELECT 'transaction_rows_dropped_missing_value', count(*)
    FROM distinct_orders WHERE order_value IS NULL
UNION ALL SELECT 'negative_order_values_corrected', count(*)
    FROM distinct_orders WHERE order_value < 0
UNION ALL SELECT 'order_value_iqr_lower', lower_fence FROM order_value_fences
UNION ALL SELECT 'order_value_iqr_upper', upper_fence FROM order_value_fences
UNION ALL SELECT 'extreme_order_value_outliers_flagged', outlier_count FROM order_value_fences
UNION ALL SELECT 'orphan_transactions_removed', coalesce(sum(order_count), 0)
    FROM orphan_transactions
UNION ALL SELECT 'final_transaction_count', count(*) FROM clean_transactions
