-- uses: distinct_orders
WITH amounts AS (
    SELECT abs(order_value) AS amount FROM distinct_orders WHERE order_value IS NOT NULL
), fences AS (
    SELECT count(*) AS value_count,
        quantile_cont(amount, 0.25) AS q1,
        quantile_cont(amount, 0.75) AS q3,
        CASE WHEN value_count > 0 THEN round(greatest(0, q1 - 3 * (q3 - q1)), 6) END AS lower_fence,
        round(q3 + 3 * (q3 - q1), 6) AS upper_fence
    FROM amounts
)
SELECT *,
    (SELECT count(*) FROM amounts WHERE amount > upper_fence) AS outlier_count,
    (SELECT coalesce(sum(amount - upper_fence), 0) FROM amounts WHERE amount > upper_fence)
        AS capped_amount
FROM fences
