WITH cells AS (
    SELECT segment, alt_segment, count(*) AS customer_count,
        sum(count(*)) OVER (PARTITION BY segment) AS in_segment,
        sum(count(*)) OVER (PARTITION BY alt_segment) AS in_alt_segment,
        sum(count(*)) OVER () AS everyone
    FROM segment_labels WHERE alt_segment IS NOT NULL GROUP BY segment, alt_segment
), pairs AS (
    SELECT sum(customer_count * (everyone - 1)) / 2 AS p,
        sum(customer_count * (in_segment - 1)) / 2 AS a,
        sum(customer_count * (in_alt_segment - 1)) / 2 AS b,
        sum(customer_count * (customer_count - 1)) / 2 AS c,
        a * b / nullif(p, 0) AS e
    FROM cells
)
SELECT segment, alt_segment, customer_count,
    (SELECT coalesce((c - e) / nullif((a + b) / 2 - e, 0), 1) FROM pairs) AS ari
FROM cells
