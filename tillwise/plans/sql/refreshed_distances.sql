-- uses: feature_refresh, trained_model
-- repeats: centre_distances
WITH customer_features AS (FROM feature_refresh),
    segment_centroids AS (FROM trained_model)
