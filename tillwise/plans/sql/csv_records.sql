-- The fields of every accepted line, as a list.
-- uses: csv_fields
SELECT source_table, line_id, file_name, list(field ORDER BY place) AS fields
FROM csv_fields
GROUP BY source_table, line_id, file_name
HAVING count(fault) = 0
