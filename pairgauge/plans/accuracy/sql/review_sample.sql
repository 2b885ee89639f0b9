-- uses: all_pairs
SELECT
    source_primary_key,
    target_primary_key,
    e.feed,
    error_matrix,
    e.er_score,
    (row_number() OVER (stratum ORDER BY md5(e.key_columns), source_primary_key))::INT AS draw,
    count(*) OVER stratum AS stratum_pairs,
    stratum_pairs / least(stratum_pairs, 25) AS weight
FROM all_pairs
WHERE e IS NOT NULL
WINDOW stratum AS (PARTITION BY e.feed, error_matrix)
QUALIFY draw <= 25
