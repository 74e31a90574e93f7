-- uses: csv_records
SELECT file_name, fields[1]::BIGINT AS customer_id, fields[2]::DATE AS order_date,
    fields[3]::DOUBLE AS order_value, fields[4] AS product_category,
    fields[5]::BOOLEAN AS is_return, fields[6] AS channel
FROM csv_records
WHERE source_table = 'transaction_csv'
