-- Each keyed pair of either matcher version with both versions' decisions and classes.
-- uses: latest_rows, error_classes
WITH truth AS (
    SELECT source_primary_key, target_primary_key, is_matched FROM latest_rows WHERE side = 'truth'
)
SELECT
    source_primary_key,
    target_primary_key,
    max(status) FILTER (side = 'er') AS status_before,
    max(status) FILTER (side = 'rerun') AS status_after,
    max(error_matrix) FILTER (side = 'er') AS class_before,
    max(error_matrix) FILTER (side = 'rerun') AS class_after,
    max(er_score) FILTER (side = 'er') AS score_before,
    max(er_score) FILTER (side = 'rerun') AS score_after,
    max(feed) FILTER (side = 'er') AS feed
FROM latest_rows
LEFT JOIN truth USING (source_primary_key, target_primary_key)
LEFT JOIN error_classes ON accepted = latest_rows.is_matched AND positive = truth.is_matched
WHERE keyed AND side <> 'truth'
GROUP BY source_primary_key, target_primary_key
