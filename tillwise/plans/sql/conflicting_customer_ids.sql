-- uses: raw_customers
SELECT customer_id,
    count(*) AS row_count,
    count(DISTINCT (signup_date, region, acquisition_channel, age, newsletter_opt_in,
        loyalty_member, support_tickets_12m, avg_satisfaction_score)) AS version_count,
    min(row_no) AS kept_row_no,
    concat_ws(',',
        if(count(DISTINCT [signup_date]) > 1, 'signup_date', NULL),
        if(count(DISTINCT [region]) > 1, 'region', NULL),
        if(count(DISTINCT [acquisition_channel]) > 1, 'acquisition_channel', NULL),
        if(count(DISTINCT [age]) > 1, 'age', NULL),
        if(count(DISTINCT [newsletter_opt_in]) > 1, 'newsletter_opt_in', NULL),
        if(count(DISTINCT [loyalty_member]) > 1, 'loyalty_member', NULL),
        if(count(DISTINCT [support_tickets_12m]) > 1, 'support_tickets_12m', NULL),
        if(count(DISTINCT [avg_satisfaction_score]) > 1, 'avg_satisfaction_score', NULL)
    ) AS differing_columns
FROM raw_customers
GROUP BY customer_id
HAVING version_count > 1
