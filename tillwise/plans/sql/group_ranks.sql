-- Each customer's average rank on each profile metric, for the held segments and three attributes.
-- uses: customer_features, feature_values
WITH memberships AS (
    SELECT customer_id, 'segment' AS group_column, segment::VARCHAR AS group_value
    FROM segment_labels
    UNION ALL
    SELECT customer_id, group_column, group_value FROM customer_features
    UNPIVOT (group_value FOR group_column IN (region, acquisition_channel, favourite_category))
), kept AS (
    SELECT group_column, group_value, feature AS metric, round(value, 8) AS value
    FROM feature_values JOIN memberships USING (customer_id)
    WHERE feature <> 'order_value_std'
    QUALIFY count(*) OVER (PARTITION BY group_column, group_value, feature) > 1
)
SELECT *,
    count(*) OVER (PARTITION BY group_column, metric, value) AS ties,
    rank() OVER (PARTITION BY group_column, metric ORDER BY value) + (ties - 1) / 2 AS mid_rank
FROM kept
