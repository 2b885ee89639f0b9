-- Each source and target of each table as its latest keyed row has it. The attributes are made
-- comparable, and are in the order of their names.
-- uses: pair_rows
WITH roles AS (
    SELECT
        side, row_id, 'source' AS role, source_primary_key AS record_key, NULL AS entity,
        [
            source_address_line, source_city, source_first_name, source_last_name,
            source_middle_name, source_postal_code, source_state, source_suffix
        ] AS written
    FROM pair_rows WHERE keyed
    UNION ALL
    SELECT
        side, row_id, 'target', target_primary_key, target_entity_id,
        [
            target_address_line, target_city, target_first_name, target_last_name,
            target_middle_name, target_postal_code, target_state, target_suffix
        ]
    FROM pair_rows WHERE keyed
)
SELECT
    side, role, record_key, entity,
    [nullif(replace(lower(x), ' ', ''), '') FOR x IN written] AS attributes,
    regexp_extract_all(lower(written[3]), '[\pL\pM]+') AS first_words,
    regexp_extract_all(lower(written[4]), '[\pL\pM]+') AS last_words
FROM roles
QUALIFY row_number() OVER (PARTITION BY side, role, record_key ORDER BY row_id DESC) = 1
