-- uses: feature_refresh
-- repeats: feature_values
WITH customer_features AS (FROM feature_refresh)
