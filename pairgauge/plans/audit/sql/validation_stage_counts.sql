-- uses: audit_records
SELECT
    (SELECT count(DISTINCT (source_primary_key, target_primary_key)) FROM er_pairs)
        AS source_records,
    (SELECT count(*) FROM reviewed_pairs) AS target_records,
    count(*) FILTER (validation_status = 'Match') AS matching_records,
    count(*) FILTER (validation_status = 'Mismatch' AND extra_or_missing_flag IS NULL)
        AS mismatching_records,
    count(*) FILTER (NOT extra_or_missing_flag) AS extra_records,
    count(*) FILTER (extra_or_missing_flag) AS missing_records
FROM audit_records
WHERE audit = 'er'
