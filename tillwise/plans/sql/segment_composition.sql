-- uses: customer_features
WITH cells AS (
    SELECT segment, attribute_name, coalesce(shown, 'Unknown') AS attribute_value,
        count(*) AS customer_count, sum(monetary_total) AS monetary_total
    FROM (FROM customer_features JOIN segment_labels USING (customer_id))
    UNPIVOT INCLUDE NULLS (
        shown FOR attribute_name IN (region, acquisition_channel, favourite_category))
    GROUP BY ALL
)
SELECT segment, attribute_name, attribute_value, customer_count,
    100 * customer_count / sum(customer_count) OVER (PARTITION BY attribute_name, segment)
        AS pct_of_segment,
    pct_of_segment / (100 * sum(customer_count) OVER (PARTITION BY attribute_name, attribute_value)
        / sum(customer_count) OVER (PARTITION BY attribute_name)) AS lift,
    monetary_total
FROM cells
