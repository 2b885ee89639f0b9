-- Three pair audits: of the matcher ('er') and its new version ('rerun') against the truth, and of
-- the matcher against the corrected truth ('corrected').
-- uses: latest_rows, corrected_truth, error_classes, pair_columns
WITH matcher AS (
    SELECT
        unnest(if(side = 'er', ['er', 'corrected'], ['rerun'])) AS audit,
        source_primary_key, target_primary_key, r AS e
    FROM latest_rows AS r
    WHERE keyed AND side <> 'truth'
),
truth AS (
    SELECT unnest(['er', 'rerun']) AS audit, source_primary_key, target_primary_key, r AS t
    FROM latest_rows AS r
    WHERE keyed AND side = 'truth'
    UNION ALL
    SELECT 'corrected', source_primary_key, target_primary_key, r FROM corrected_truth AS r
),
compared AS (
    SELECT *, [
        e IS NOT NULL AND t IS NOT NULL AND (
            e.cells[i] IS NOT DISTINCT FROM t.cells[i] OR i IN (3, 5) AND list_has_any(
                regexp_extract_all(lower(e.cells[i]), '[\pL\pM]+'),
                regexp_extract_all(lower(t.cells[i]), '[\pL\pM]+')
            ) IS TRUE
        )
        FOR i IN range(1, 30)
    ] AS agrees
    FROM matcher FULL JOIN truth USING (audit, source_primary_key, target_primary_key)
),
named AS (
    SELECT *, [names[i] FOR i IN range(1, 30) IF NOT agrees[i]] AS differing
    FROM compared, pair_columns
)
SELECT
    audit,
    source_primary_key,
    target_primary_key,
    if(e IS NULL, t.target_entity_id, e.target_entity_id) AS target_entity_id,
    t.human_review,
    e.status AS match_status_er,
    t.status AS match_status_manual,
    error_matrix,
    array_to_string(agrees::INT[], '') AS mismatches_code,
    coalesce(array_to_string(differing, ','), '') AS mismatches_columns,
    (100 * len(differing) // 29)::INT AS mismatch_deviation,
    CASE
        WHEN e IS NULL THEN 'Record Missing from ER Output'
        WHEN t IS NULL THEN 'Extra Record in ER Output'
        WHEN len(differing) = 0 THEN 'NA'
        WHEN agrees[19] THEN 'Other columns mismatch'
        WHEN len(differing) = 1 THEN 'Only WE_PID mismatch'
        ELSE 'WE_PID and other column mismatch'
    END AS mismatch_type,
    if(e.cells IS NOT DISTINCT FROM t.cells, 'Match', 'Mismatch') AS validation_status
FROM named LEFT JOIN error_classes ON accepted = e.is_matched AND positive = t.is_matched
