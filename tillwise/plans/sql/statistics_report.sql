-- uses: statistical_validation
SELECT metric,
    row_number() OVER (ORDER BY round(effect_size_epsilon_sq, 8) DESC NULLS LAST, metric)::INT
        AS list_position,
    round_even(h_statistic, 1) AS h_statistic,
    printf(if(p_value < 0.0001, '%.2e', '%.4f'), p_value) AS p_text,
    printf(if(p_value_fdr_corrected < 0.0001, '%.2e', '%.4f'), p_value_fdr_corrected)
        AS p_corrected_text,
    significant_after_correction,
    round_even(effect_size_epsilon_sq, 3) AS effect_size_epsilon_sq,
    effect_size_label
FROM statistical_validation
