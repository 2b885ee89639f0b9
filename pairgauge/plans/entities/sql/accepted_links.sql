-- Each accepted pair as a step in both directions; row_id identifies the link within its side.
-- uses: latest_rows
SELECT
    side,
    row_id,
    unnest([source_primary_key, target_primary_key]) AS here,
    unnest([target_primary_key, source_primary_key]) AS there
FROM latest_rows
WHERE keyed AND is_matched AND side IN ('er', 'truth')
