-- The keyed pairs that only one side has, with that side's latest row r.
-- uses: all_pairs
SELECT
    source_primary_key,
    target_primary_key,
    if(t IS NULL, 'extra', 'missing') AS side,
    coalesce(e.pair, t.pair) AS r
FROM all_pairs
WHERE error_matrix IS NULL
