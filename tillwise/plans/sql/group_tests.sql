-- Kruskal-Wallis tests by the textbook formula. The chi-square tail is the incomplete gamma
-- function: its power series below the mode, its continued fraction above.
-- uses: group_ranks
WITH sums AS (
    SELECT group_column, metric, count(*) AS size, sum(mid_rank) AS rank_sum,
        sum(ties * ties - 1) AS tied
    FROM group_ranks GROUP BY group_column, metric, group_value
), tests AS (
    SELECT group_column, metric, sum(size)::BIGINT AS n, count(*)::INT AS k_groups,
        (12 / n / (n + 1) * sum(rank_sum * rank_sum / size) - 3 * (n + 1))
            / nullif(1 - sum(tied) / (pow(n, 3) - n), 0) AS h_statistic,
        (h_statistic - k_groups + 1) / (n - k_groups) AS effect,
        (k_groups - 1) / 2 AS a,
        h_statistic / 2 AS x
    FROM sums GROUP BY group_column, metric HAVING count(*) > 1
), tails AS (
    SELECT *,
        CASE WHEN x <= 0 THEN 1
            WHEN x < a + 1
                THEN 1 - list_sum([exp((a + i) * ln(x) - x - lgamma(a + i + 1)) FOR i IN range(2000)])
            ELSE exp(a * ln(x) - x - lgamma(a)) / (x + list_reduce(
                range(2000, 0, -1)::DOUBLE[], lambda rest, i: (i - a) / (1 + i / (x + rest))))
        END AS tail,
        if(tail < 1e-300, 0, tail) AS p_value
    FROM tests
), scaled AS (
    SELECT *, p_value * count(p_value) OVER (PARTITION BY group_column)
        / row_number() OVER (PARTITION BY group_column ORDER BY p_value NULLS LAST) AS stepped
    FROM tails
)
SELECT group_column, metric, h_statistic, p_value, effect AS effect_size_epsilon_sq, n, k_groups,
    min(stepped) OVER (PARTITION BY group_column ORDER BY p_value DESC NULLS FIRST)
        AS p_value_fdr_corrected,
    coalesce(p_value_fdr_corrected <= 0.05, false) AS significant_after_correction,
    CASE WHEN effect IS NULL THEN 'n/a' WHEN effect < 0.01 THEN 'negligible'
        WHEN effect < 0.06 THEN 'small' WHEN effect < 0.14 THEN 'medium' ELSE 'large'
    END AS effect_size_label
FROM scaled
