-- uses: pair_rows
SELECT
    side,
    source_primary_key,
    target_primary_key,
    count(*) AS total_rows,
    count(DISTINCT row_id) AS loads,
    count(DISTINCT cells) AS versions,
    max(row_id) AS latest_row_id,
    count(DISTINCT rule_holds) = 2 AS status_conflict,
    count(DISTINCT confirmed) = 2 AS verdict_conflict
FROM pair_rows
WHERE keyed AND side IN ('er', 'truth')
GROUP BY side, source_primary_key, target_primary_key
HAVING total_rows > 1
