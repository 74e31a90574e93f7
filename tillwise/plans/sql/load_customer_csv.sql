-- uses: csv_records
SELECT line_id, fields[1]::BIGINT AS customer_id, fields[2]::DATE AS signup_date,
    fields[3] AS region, fields[4] AS acquisition_channel, fields[5]::DOUBLE AS age,
    fields[6]::BOOLEAN AS newsletter_opt_in, fields[7]::BOOLEAN AS loyalty_member,
    fields[8]::INT AS support_tickets_12m, fields[9]::DOUBLE AS avg_satisfaction_score
FROM csv_records
WHERE source_table = 'customer_csv'
