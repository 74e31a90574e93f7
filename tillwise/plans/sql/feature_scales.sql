-- uses: reshaped_values
SELECT feature, lambda_value, avg(value) AS feature_mean,
    if(min(value) = max(value), 0, stddev_pop(value)) AS feature_std
FROM reshaped_values
GROUP BY feature, lambda_value
