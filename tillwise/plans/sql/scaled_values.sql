-- uses: reshaped_values, feature_scales
SELECT customer_id, feature, if(feature_std = 0, 0, (value - feature_mean) / feature_std) AS value
FROM reshaped_values JOIN feature_scales USING (feature)
