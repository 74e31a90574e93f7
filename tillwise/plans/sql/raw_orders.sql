-- The order log with NaN as null.
SELECT * REPLACE (if(isnan(order_value), NULL, order_value) AS order_value) FROM transaction_log
