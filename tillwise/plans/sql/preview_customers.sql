-- uses: raw_customers
SELECT * FROM raw_customers ORDER BY row_no LIMIT 5
