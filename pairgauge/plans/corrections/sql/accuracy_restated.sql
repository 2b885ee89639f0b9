-- uses: truth_events, error_classes
WITH days AS (SELECT day, count(*) AS changes FROM valid_changes GROUP BY day),
truth AS (
    SELECT days.day, source_primary_key, target_primary_key, is_matched AS positive
    FROM days JOIN truth_events AS event ON event.day IS NULL OR event.day <= days.day
    QUALIFY change_type IS DISTINCT FROM 'delete' AND row_number() OVER (
        PARTITION BY days.day, source_primary_key, target_primary_key
        ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
),
matcher AS (
    SELECT source_primary_key, target_primary_key, is_matched AS accepted
    FROM latest_rows
    WHERE side = 'er'
)
SELECT
    day,
    changes,
    count(*) FILTER (error_matrix = 'TP') AS tp,
    count(*) FILTER (error_matrix = 'FP') AS fp,
    count(*) FILTER (error_matrix = 'FN') AS fn,
    count(*) FILTER (error_matrix = 'TN') AS tn,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM days
LEFT JOIN truth USING (day)
LEFT JOIN matcher USING (source_primary_key, target_primary_key)
LEFT JOIN error_classes USING (accepted, positive)
GROUP BY day, changes
