-- The keyed pairs that both the matcher and the truth have.
-- uses: all_pairs
SELECT
    *,
    (error_matrix = 'TP')::INT AS is_tp,
    (error_matrix = 'FP')::INT AS is_fp,
    (error_matrix = 'FN')::INT AS is_fn,
    (error_matrix = 'TN')::INT AS is_tn
FROM all_pairs
WHERE error_matrix IS NOT NULL
