-- uses: scaled_values, feature_scales
SELECT segment, feature, count(*) AS member_count, lambda_value, feature_mean, feature_std,
    avg(value) AS centre
FROM scaled_values JOIN segment_labels USING (customer_id) JOIN feature_scales USING (feature)
GROUP BY ALL
