-- uses: pair_audits, valid_changes
SELECT a.* EXCLUDE (audit), touched IS TRUE AS revalidated
FROM pair_audits AS a
LEFT JOIN (
    SELECT DISTINCT source_primary_key, target_primary_key, true AS touched FROM valid_changes
) USING (source_primary_key, target_primary_key)
WHERE audit = 'corrected'
