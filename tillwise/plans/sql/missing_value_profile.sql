-- uses: first_records, distinct_orders
WITH cells AS (
    SELECT 'customer_master' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM first_records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'transaction_log', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM distinct_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    count(*) AS row_count,
    count(*) FILTER (cell IS NULL OR column_name IN ('region', 'channel')
        AND regexp_full_match(cell, '(?i)[\pZ\t-\r\x85]*(nan)?[\pZ\t-\r\x85]*')) AS missing_count,
    round_even(10000 * missing_count / row_count, 0) / 100 AS missing_pct
FROM cells
GROUP BY table_name, column_name
HAVING missing_count > 0
