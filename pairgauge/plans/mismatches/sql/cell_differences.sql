-- uses: compared_cells, single_bytes
WITH differing AS (
    SELECT *, array_to_string(list_distinct(split(er_value || truth_value, '')), '') AS alphabet
    FROM compared_cells
    WHERE differs AND place <= 19
)
SELECT source_primary_key, target_primary_key, column_name, er_value, truth_value, CASE
    WHEN concat(er_value, truth_value) = '' THEN 'null_vs_empty'
    WHEN coalesce(er_value, '') = '' THEN 'absent_in_er'
    WHEN coalesce(truth_value, '') = '' THEN 'absent_in_truth'
    WHEN replace(lower(er_value), ' ', '') = replace(lower(truth_value), ' ', '')
        THEN 'case_or_space'
    WHEN swapped THEN 'swapped_names'
    WHEN levenshtein(
        translate(er_value, alphabet, stand_ins), translate(truth_value, alphabet, stand_ins)
    ) <= 2 THEN 'near'
    ELSE 'other'
END AS kind
FROM differing, single_bytes
