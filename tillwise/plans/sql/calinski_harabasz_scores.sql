-- uses: scaled_values
WITH members AS (
    SELECT *,
        avg(value) OVER (PARTITION BY labelling, feature, group_no) AS group_mean,
        avg(value) OVER (PARTITION BY labelling, feature) AS overall_mean
    FROM (FROM segment_labels UNPIVOT (group_no FOR labelling IN (segment, alt_segment)))
    JOIN scaled_values USING (customer_id)
)
SELECT labelling,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT group_no)::INT AS group_count,
    coalesce(sum(pow(value - group_mean, 2)), 0) AS inertia,
    coalesce(sum(pow(group_mean - overall_mean, 2)), 0) AS between_ss,
    CASE WHEN group_count < 2 OR group_count = customer_count THEN NULL
        WHEN inertia = 0 THEN 1
        ELSE (between_ss / (group_count - 1)) / (inertia / (customer_count - group_count))
    END AS score
FROM (VALUES ('segment'), ('alt_segment')) names(labelling) LEFT JOIN members USING (labelling)
GROUP BY labelling
