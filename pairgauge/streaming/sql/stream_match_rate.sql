-- uses: pair_rows
WITH scorings AS (
    SELECT DISTINCT ON (row_id) *, floor(epoch_us(scored_at) / 21600e6) AS quarter_day
    FROM pair_rows
    WHERE side = 'er' AND scored_at IS NOT NULL
)
SELECT
    to_timestamp((quarter_day - steps) * 21600) AS window_start,
    feed,
    count(*) AS scorings,
    count(*) FILTER (is_matched) AS "matched",
    count(*) FILTER (list_count(scores) < 9) AS incomplete,
    "matched" / count(*) AS match_rate
FROM scorings, range(4) AS back (steps)
GROUP BY window_start, feed
