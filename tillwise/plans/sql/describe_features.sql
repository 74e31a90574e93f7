-- uses: feature_values
SELECT feature, count(*) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM feature_values
WHERE feature IN ('recency_days', 'frequency', 'monetary_total', 'avg_order_value', 'tenure_months')
GROUP BY feature
