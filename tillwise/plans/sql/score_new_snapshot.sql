-- uses: refreshed_distances, customer_features
SELECT customer_id, segment, distance,
    customer_id NOT IN (SELECT customer_id FROM customer_features) AS is_new
FROM refreshed_distances
WHERE place = 1
