-- Both values of every column after the keys, for the pairs that both sides have.
-- uses: classed_pairs, pair_columns
SELECT
    source_primary_key,
    target_primary_key,
    place,
    names[place] AS column_name,
    e.cells[place] AS er_value,
    t.cells[place] AS truth_value,
    er_value IS DISTINCT FROM truth_value AS differs,
    error_matrix IN ('FP', 'FN') AS is_error,
    CASE
        WHEN place IN (3, 5) THEN e.cells[3] = t.cells[5] AND e.cells[5] = t.cells[3]
        WHEN place IN (4, 6) THEN e.cells[4] = t.cells[6] AND e.cells[6] = t.cells[4]
    END AS swapped
FROM classed_pairs, pair_columns, range(3, 30) AS places (place)
