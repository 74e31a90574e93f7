-- uses: group_ranks
SELECT metric, group_value::INT AS segment, count(*) AS value_count, sum(mid_rank) AS rank_sum,
    avg(mid_rank) AS mean_rank
FROM group_ranks
WHERE group_column = 'segment'
GROUP BY metric, group_value
