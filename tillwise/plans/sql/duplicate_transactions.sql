-- uses: distinct_orders
SELECT *, (copies - 1) * order_value AS excess_value FROM distinct_orders WHERE copies > 1
