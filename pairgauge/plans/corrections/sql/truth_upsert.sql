-- uses: corrected_truth
SELECT
    pair.*,
    human_review,
    CASE WHEN change_id IS NULL THEN 'kept' WHEN reviewed THEN 'updated' ELSE 'inserted' END
        AS origin,
    change_id
FROM corrected_truth
LEFT JOIN (
    SELECT DISTINCT source_primary_key, target_primary_key, true AS reviewed FROM reviewed_pairs
) USING (source_primary_key, target_primary_key)
