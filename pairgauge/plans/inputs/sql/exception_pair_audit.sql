-- uses: all_pairs, error_classes
SELECT
    source_primary_key,
    target_primary_key,
    times_listed,
    e IS NOT NULL AS in_er,
    t IS NOT NULL AS in_truth,
    t.status AS match_status_manual,
    all_pairs.error_matrix AS class_with,
    unlisted.error_matrix AS class_without
FROM (SELECT *, count(*) AS times_listed FROM exception_pairs GROUP BY ALL)
LEFT JOIN all_pairs USING (source_primary_key, target_primary_key)
LEFT JOIN error_classes AS unlisted ON accepted = e.is_matched AND positive = t.rule_holds
