-- uses: audit_records
SELECT
    t.row_id, unnest(t.pair), t.status AS match_status_manual, t.human_review,
    validation_status, mismatches_code, extra_or_missing_flag
FROM audit_records
WHERE audit = 'er' AND extra_or_missing_flag
