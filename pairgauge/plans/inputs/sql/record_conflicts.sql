-- uses: latest_rows, pair_columns
WITH uses AS (
    SELECT
        names[place] AS column_name,
        split_part(column_name, '_', 1) AS role,
        if(role = 'source', source_primary_key, target_primary_key) AS record_key,
        cells[place] AS cell,
        count(*) AS uses
    FROM latest_rows, pair_columns, range(3, 20) AS places (place)
    WHERE side = 'er' AND keyed AND cell IS NOT NULL
    GROUP BY ALL
)
SELECT
    role,
    record_key,
    column_name,
    count(*) AS distinct_values,
    sum(uses)::BIGINT AS pairs,
    first(cell ORDER BY uses DESC, cell) AS top_value,
    max(uses) AS top_pairs
FROM uses
GROUP BY role, record_key, column_name
HAVING distinct_values > 1
