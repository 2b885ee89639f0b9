-- uses: compared_cells
SELECT
    source_primary_key, target_primary_key, column_name, er_value, truth_value,
    list_has_any(
        regexp_split_to_array(er_value, '[^a-z]+'), regexp_split_to_array(truth_value, '[^a-z]+')
    ) IS TRUE AS raw_overlap,
    list_has_any(
        regexp_extract_all(lower(er_value), '[\pL\pM]+'),
        regexp_extract_all(lower(truth_value), '[\pL\pM]+')
    ) IS TRUE AS word_overlap
FROM compared_cells
WHERE differs AND column_name IN ('source_first_name', 'source_last_name')
