-- The report on the new version under a threshold of 0.85 and no exceptions, without its batch id.
-- uses: audit_records, latest_rows, error_classes
WITH decisions AS (
    SELECT DISTINCT
        side,
        row_id,
        (er_rank = 1 AND suffix_score > 0 AND (er_score >= 0.85 OR supported)) IS TRUE AS holds,
        if(holds, 'Matched', 'NOT Matched') AS decision
    FROM pair_rows
),
truth AS (
    SELECT source_primary_key, target_primary_key, holds
    FROM latest_rows JOIN decisions USING (side, row_id)
    WHERE side = 'truth'
)
SELECT DISTINCT ON (er_row_id, t.cells[:21], t.written[:21], t.human_review, manual.decision)
    e.source_primary_key, e.target_primary_key, e.target_entity_id, t.human_review,
    matcher.decision AS match_status_er, manual.decision AS match_status_manual, error_matrix,
    mismatches_code, mismatches_columns, mismatch_deviation, mismatch_type, validation_status
FROM audit_records
LEFT JOIN decisions AS matcher ON matcher.side = 'rerun' AND matcher.row_id = er_row_id
LEFT JOIN decisions AS manual ON manual.side = 'truth' AND manual.row_id = truth_row_id
LEFT JOIN truth ON truth.source_primary_key = e.source_primary_key
    AND truth.target_primary_key = e.target_primary_key
LEFT JOIN error_classes ON accepted = matcher.holds AND positive = truth.holds
WHERE audit = 'rerun'
