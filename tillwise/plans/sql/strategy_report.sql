-- uses: segment_profile
WITH advised AS (
    SELECT p.*, coalesce(a.action_text, 'Monitor and tailor engagement.') AS action_text
    FROM segment_profile p
    LEFT JOIN segment_actions a ON a.segment_name = split_part(p.segment_name, ' (Segment', 1)
)
SELECT segment,
    row_number() OVER (ORDER BY pct_of_total_monetary DESC, segment)::INT AS priority,
    segment_name, format('{:,}', customer_count) AS customers_text,
    pct_of_customers, pct_of_total_monetary,
    '£' || format('{:,.2f}', avg_monetary_total) AS avg_monetary_text,
    action_text, replace(split_part(action_text, '.', 1), '**', '') AS short_action
FROM advised
