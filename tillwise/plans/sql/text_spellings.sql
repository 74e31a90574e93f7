-- uses: raw_customers, raw_orders
WITH texts AS (
    SELECT 'region' AS column_name, region AS raw_text FROM raw_customers
    UNION ALL SELECT 'channel', channel FROM raw_orders
), counted AS (
    SELECT column_name, raw_text, count(*) AS row_count,
        regexp_replace(raw_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS trimmed
    FROM texts WHERE raw_text IS NOT NULL GROUP BY column_name, raw_text
)
SELECT column_name, raw_text,
    CASE WHEN lower(trimmed) IN ('', 'nan') THEN 'Unknown'
        ELSE array_to_string(
            [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(trimmed, '\pL+|\PL+')], '')
    END AS clean_text,
    row_count
FROM counted
