-- Every field of every line that is not skipped, with its fault if it has one.
WITH layouts(source_table, names, kinds, required) AS (VALUES
    ('customer_csv',
        ['customer_id', 'signup_date', 'region', 'acquisition_channel', 'age', 'newsletter_opt_in',
            'loyalty_member', 'support_tickets_12m', 'avg_satisfaction_score'],
        ['bigint', 'date', 'text', 'text', 'double', 'flag', 'flag', 'int', 'double'],
        [1, 2, 6, 7]),
    ('transaction_csv',
        ['customer_id', 'order_date', 'order_value', 'product_category', 'is_return', 'channel'],
        ['bigint', 'date', 'double', 'text', 'flag', 'text'],
        [2, 5])
), lines AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS parts,
        len(parts) = len(names) AND array_to_string(parts, ',') = line_text AS well_formed
    FROM (SELECT 'customer_csv' AS source_table, * FROM customer_csv
        UNION ALL SELECT 'transaction_csv', * FROM transaction_csv)
    JOIN layouts USING (source_table)
    WHERE line_text NOT IN ('', array_to_string(names, ','))
), fields AS (
    SELECT *,
        nullif(if(parts[place][1] = '"', replace(parts[place][2:-2], '""', '"'), parts[place]), '')
            AS field
    FROM (SELECT *, unnest(range(1, len(names) + 1)) AS place FROM lines)
)
SELECT source_table, line_id, file_name, line_text, place, names[place] AS column_name, field,
    CASE WHEN NOT well_formed THEN 'field_count'
        WHEN field IS NULL THEN if(place IN required, 'missing_required', NULL)
        WHEN NOT CASE kinds[place]
            WHEN 'bigint' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
            WHEN 'int' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS INT) IS NOT NULL
            WHEN 'double' THEN field SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
            WHEN 'flag' THEN lower(field) IN ('true', 'false')
            WHEN 'date' THEN field SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                AND coalesce(year(try_cast(field AS DATE)), 0) > 0
        END THEN 'bad_value'
    END AS fault
FROM fields
