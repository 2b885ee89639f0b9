-- uses: audit_records
WITH mismatches AS (
    SELECT * FROM audit_records
    WHERE audit = 'er' AND validation_status = 'Mismatch' AND extra_or_missing_flag IS NULL
),
truth AS (
    SELECT DISTINCT
        row_id AS truth_row_id, COLUMNS('^(?:source|target|er)_.*|.*_score$') AS '\0_truth'
    FROM reviewed_pairs
)
SELECT er_row_id, truth_row_id, mismatches_code, unnest(e.pair), truth.* EXCLUDE (truth_row_id)
FROM mismatches JOIN truth USING (truth_row_id)
