-- uses: pair_rows
WITH scorings AS (
    SELECT DISTINCT row_id, source_primary_key, target_primary_key, scored_at
    FROM pair_rows
    WHERE side = 'er' AND keyed AND is_matched AND scored_at IS NOT NULL
)
SELECT
    s.*,
    count(DISTINCT r.row_id) AS timely_reviews,
    min(reviewed_at) AS first_reviewed_at,
    first(human_review ORDER BY reviewed_at, r.row_id) AS human_review,
    min(epoch_us(reviewed_at) - epoch_us(scored_at)) // 1000000 AS lag_seconds
FROM scorings AS s
LEFT JOIN reviewed_pairs AS r
    ON r.source_primary_key = s.source_primary_key AND r.target_primary_key = s.target_primary_key
    AND epoch_us(reviewed_at) - epoch_us(scored_at) BETWEEN 0 AND 168 * 3600000000
GROUP BY ALL
