-- uses: feature_values, refreshed_values, feature_scales
WITH both_months AS (
    SELECT feature, value, value AS was, NULL AS now FROM feature_values
    UNION ALL SELECT feature, value, NULL, value FROM refreshed_values
), gaps AS (
    SELECT *, count(was) OVER so_far / count(was) OVER whole
        - count(now) OVER so_far / count(now) OVER whole AS gap
    FROM both_months SEMI JOIN feature_scales USING (feature)
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY round(value, 8))
)
SELECT feature, avg(was) AS mean_before, avg(now) AS mean_after,
    if(min(was) = max(was), 0, stddev_pop(was)) AS std_before,
    (mean_after - mean_before) / nullif(std_before, 0) AS mean_shift,
    max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY feature
