-- uses: statistics_report
SELECT effect_size_label, count(*)::INT AS metric_count,
    (count(*) FILTER (significant_after_correction))::INT AS significant_count,
    string_agg(metric, ', ' ORDER BY list_position) AS metric_list
FROM statistics_report
GROUP BY effect_size_label
