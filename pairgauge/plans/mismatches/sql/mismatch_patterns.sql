-- uses: reconcile_pairs
SELECT
    mismatches_code,
    mismatches_columns,
    mismatch_type,
    count(*) AS pairs,
    count(*) FILTER (error_matrix IN ('FP', 'FN')) AS errors,
    row_number() OVER ranking AS pattern_rank,
    sum(pairs) OVER ranking / sum(pairs) OVER () AS cumulative_share,
    min(source_primary_key) AS example_source_key,
    first(target_primary_key ORDER BY source_primary_key, target_primary_key) AS example_target_key
FROM reconcile_pairs
WHERE error_matrix IS NOT NULL AND mismatches_code LIKE '%0%'
GROUP BY mismatches_code, mismatches_columns, mismatch_type
WINDOW ranking AS (ORDER BY count(*) DESC, mismatches_code)
