-- uses: latest_rows
SELECT
    source_primary_key,
    target_primary_key,
    er_score,
    er_rank,
    (rank() OVER (PARTITION BY source_primary_key ORDER BY er_score DESC))::INT AS expected_rank,
    count(*) OVER (PARTITION BY source_primary_key) AS candidates,
    rule_holds <> (
        (expected_rank = 1 AND suffix_score > 0 AND (er_score >= 0.8 OR supported)) IS TRUE
    ) AS status_changes
FROM latest_rows
WHERE side = 'er' AND keyed AND isfinite(er_score)
QUALIFY er_rank IS DISTINCT FROM expected_rank
