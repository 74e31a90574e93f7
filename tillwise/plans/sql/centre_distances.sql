-- Every customer's distance from every held segment's centre, nearest first.
-- uses: reshaped_values, segment_centroids
SELECT customer_id, segment,
    sqrt(sum(pow(if(feature_std = 0, 0, (value - feature_mean) / feature_std) - centre, 2)
        ORDER BY feature)) AS distance,
    row_number() OVER (PARTITION BY customer_id ORDER BY distance, segment) AS place
FROM reshaped_values JOIN segment_centroids USING (feature)
GROUP BY customer_id, segment
