-- uses: pair_rows
SELECT
    source_primary_key,
    target_primary_key,
    key_columns,
    count(*) OVER (PARTITION BY key_columns) AS colliding_pairs,
    count(*) FILTER (side = 'er') AS er_rows,
    count(*) FILTER (side = 'truth') AS truth_rows
FROM pair_rows
WHERE side IN ('er', 'truth')
GROUP BY source_primary_key, target_primary_key, key_columns
QUALIFY colliding_pairs > 1
