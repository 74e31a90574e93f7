-- uses: nearest_centroid, score_new_snapshot, customer_features, feature_refresh
SELECT was.segment AS from_segment, now.segment AS to_segment, count(*) AS customer_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY was.segment) AS pct_of_from,
    coalesce(sum(was.monetary_total), 0) AS spend_before,
    coalesce(sum(now.monetary_total), 0) AS spend_after
FROM (FROM nearest_centroid JOIN customer_features USING (customer_id)) was
FULL JOIN (FROM score_new_snapshot JOIN feature_refresh USING (customer_id)) now USING (customer_id)
GROUP BY was.segment, now.segment
