-- uses: csv_fields
SELECT source_table, line_id, file_name, fault AS reason,
    if(fault = 'field_count', NULL, column_name) AS column_name, line_text
FROM csv_fields
WHERE fault IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_table, line_id ORDER BY fault = 'missing_required', place) = 1
