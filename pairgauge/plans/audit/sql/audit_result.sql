-- The result of the default audit, without its batch id.
-- uses: audit_records, classed_pairs
WITH records AS (
    SELECT DISTINCT ON (er_row_id, t.cells, t.written, t.human_review) *
    FROM audit_records
    WHERE audit = 'er'
),
classes AS (SELECT e.row_id AS er_row_id, error_matrix FROM classed_pairs)
SELECT
    unnest(e.pair), e.status AS match_status_er, error_matrix,
    e.fingerprint AS src_tgt_md5_hash_column, t.status AS match_status_manual, t.human_review,
    validation_status, mismatches_code, extra_or_missing_flag,
    mismatches_columns, mismatch_deviation, mismatch_type
FROM records LEFT JOIN classes USING (er_row_id)
