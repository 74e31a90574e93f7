-- uses: first_records
SELECT * REPLACE (
        if(isnan(age), NULL, age) AS age,
        if(isnan(avg_satisfaction_score), NULL, avg_satisfaction_score) AS avg_satisfaction_score),
    customer_id NOT IN (SELECT customer_id FROM first_records) AS is_new
FROM (
    FROM first_records
    UNION ALL BY NAME SELECT * EXCLUDE (feed_no), feed_no FROM customer_feed
)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, feed_no DESC) = 1
