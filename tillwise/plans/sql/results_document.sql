-- uses: cleaning_log, eda_summary, segment_profile, statistical_validation, dashboard_kpis
WITH fields AS (
    SELECT 'profile' AS section_name, segment AS item, field_name, shown
    FROM (SELECT COLUMNS(*)::VARCHAR FROM segment_profile)
    UNPIVOT INCLUDE NULLS (shown FOR field_name IN (COLUMNS(* EXCLUDE (segment))))
    UNION ALL
    SELECT 'stats', metric, field_name, shown
    FROM (SELECT COLUMNS(*)::VARCHAR FROM statistical_validation)
    UNPIVOT INCLUDE NULLS (shown FOR field_name IN (COLUMNS(* EXCLUDE (metric))))
    UNION ALL
    SELECT 'dashboard', '', field_name, shown
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dashboard_kpis)
    UNPIVOT INCLUDE NULLS (shown FOR field_name IN (COLUMNS(*)))
)
SELECT section_name, item, field_name, try_cast(shown AS DOUBLE) AS number_value,
    if(number_value IS NULL, shown, NULL) AS text_value
FROM fields
UNION ALL SELECT 'clean_log', '', entry_name, entry_value, NULL FROM cleaning_log
UNION ALL SELECT 'eda_summary', finding, subject, figure, NULL FROM eda_summary
