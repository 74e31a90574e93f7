-- uses: centre_distances
SELECT nearest.customer_id, nearest.segment, nearest.distance,
    runner_up.segment AS second_segment, runner_up.distance AS second_distance,
    held.segment AS held_segment
FROM centre_distances nearest
LEFT JOIN centre_distances runner_up
    ON runner_up.customer_id = nearest.customer_id AND runner_up.place = 2
LEFT JOIN segment_labels held ON held.customer_id = nearest.customer_id
WHERE nearest.place = 1
