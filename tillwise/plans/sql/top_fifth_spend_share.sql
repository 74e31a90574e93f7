-- uses: customer_features, customer_spend_ranks
SELECT count(*) AS customer_count,
    count(*) FILTER (in_top20) AS top_count,
    min(monetary_total) FILTER (in_top20) AS cutoff_spend,
    sum(monetary_total) FILTER (in_top20) AS top_spend,
    sum(monetary_total) AS total_spend,
    100 * top_spend / nullif(total_spend, 0) AS share_pct
FROM customer_features JOIN customer_spend_ranks USING (customer_id)
