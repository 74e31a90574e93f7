-- uses: load_customer_csv, csv_orders
-- repeats: customer_features
WITH raw_customers AS (SELECT * RENAME (line_id AS row_no) FROM load_customer_csv),
    raw_orders AS (SELECT * EXCLUDE (file_name) FROM csv_orders)
