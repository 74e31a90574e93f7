-- The scoring model under a name of its own, for scoring features that it was not trained on.
-- uses: segment_centroids
FROM segment_centroids
