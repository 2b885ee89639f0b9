-- uses: audit_result
SELECT
    validation_status,
    mismatch_type,
    error_matrix,
    count(*) AS records,
    records / sum(records) OVER () AS share,
    avg(mismatch_deviation) AS mean_deviation,
    max(mismatch_deviation) AS max_deviation,
    (validation_status = 'Match') <> (mismatch_type = 'NA') AS contradictory
FROM audit_result
GROUP BY validation_status, mismatch_type, error_matrix
