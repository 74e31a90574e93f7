-- uses: centre_distances, segment_centroids
WITH spreads AS (
    SELECT segment, count(*) AS customer_count, avg(distance) AS spread
    FROM centre_distances JOIN segment_labels USING (customer_id, segment)
    GROUP BY segment
), centres AS (
    FROM segment_centroids JOIN spreads USING (segment)
), rivals AS (
    SELECT a.segment, b.segment AS rival_segment,
        coalesce(min(a.spread + b.spread) / nullif(sqrt(sum(pow(a.centre - b.centre, 2))), 0), 0)
            AS worst_ratio
    FROM centres a JOIN centres b ON a.feature = b.feature AND a.segment <> b.segment
    GROUP BY a.segment, b.segment
    QUALIFY row_number() OVER (PARTITION BY a.segment ORDER BY worst_ratio DESC, b.segment) = 1
)
SELECT *, avg(worst_ratio) OVER () AS davies_bouldin_index
FROM spreads LEFT JOIN rivals USING (segment)
