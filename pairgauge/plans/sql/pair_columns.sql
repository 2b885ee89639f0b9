-- The names of the 29 pair columns, as one list.
SELECT [
    'source_primary_key', 'target_primary_key', 'source_first_name', 'target_first_name',
    'source_last_name', 'target_last_name', 'source_address_line', 'target_address_line',
    'source_city', 'target_city', 'source_middle_name', 'target_middle_name',
    'source_postal_code', 'target_postal_code', 'source_state', 'target_state',
    'source_suffix', 'target_suffix', 'target_entity_id', 'er_score', 'er_rank',
    'first_name_score', 'last_name_score', 'middle_name_score', 'city_score',
    'address_line_score', 'state_score', 'postal_code_score', 'suffix_score'
] AS names
