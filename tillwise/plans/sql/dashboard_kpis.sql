-- uses: segment_profile, top_fifth_spend_share
WITH segments AS (
    SELECT *, if(segment_name ILIKE '%at-risk%', 'Infinity'::DOUBLE, avg_recency_days) AS risk
    FROM segment_profile
)
SELECT (SELECT customer_count FROM top_fifth_spend_share) AS total_customers,
    count(*)::INT AS n_segments,
    first(segment_name ORDER BY customer_count DESC, segment) AS largest_segment,
    first(pct_of_customers ORDER BY customer_count DESC, segment) AS largest_segment_pct,
    first(segment_name ORDER BY pct_of_total_monetary DESC, segment) AS highest_value_segment,
    max(pct_of_total_monetary) AS highest_value_segment_pct_spend,
    first(segment_name ORDER BY risk DESC, segment) AS at_risk_segment,
    first(customer_count ORDER BY risk DESC, segment) AS at_risk_segment_count,
    (SELECT round_even(share_pct, 2) FROM top_fifth_spend_share) AS top20pct_customers_spend_share
FROM segments
