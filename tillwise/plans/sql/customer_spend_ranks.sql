-- uses: customer_features
WITH ranked AS (
    SELECT customer_id, count(*) OVER () AS n,
        (rank() OVER by_spend + count(*) OVER by_spend) / 2 AS monetary_rank,
        (rank() OVER by_orders + count(*) OVER by_orders) / 2 AS frequency_rank
    FROM customer_features
    WINDOW by_spend AS (ORDER BY round(monetary_total, 8) DESC),
        by_orders AS (ORDER BY frequency DESC)
)
SELECT customer_id, monetary_rank, frequency_rank,
    (monetary_rank + frequency_rank - 2) / (2 * greatest(n - 1, 1)) AS value_standing,
    row_number() OVER (ORDER BY monetary_rank, customer_id) <= greatest(n // 5, 1) AS in_top20
FROM ranked
