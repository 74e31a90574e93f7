-- uses: score_new_snapshot
SELECT customer_id, held.segment AS old_segment, scored.segment,
    if(scored.segment IS NULL, NULL, alt_segment) AS alt_segment,
    CASE WHEN scored.segment IS NULL THEN 'deleted' WHEN held.segment IS NULL THEN 'inserted'
        WHEN held.segment <> scored.segment THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM segment_labels held FULL JOIN score_new_snapshot scored USING (customer_id)
