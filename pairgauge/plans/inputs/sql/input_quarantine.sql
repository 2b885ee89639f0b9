-- uses: pair_rows
SELECT DISTINCT side, row_id, source_primary_key, target_primary_key, concat_ws(
    ',',
    if(NOT keyed OR '' IN (source_primary_key, target_primary_key), 'no_key', NULL),
    if(list_bool_or([k <> trim(k, ' ') FOR k IN texts[:2]]), 'padded_key', NULL),
    if(coalesce(target_entity_id, '') = '', 'no_entity', NULL),
    if(coalesce(er_rank, 0) < 1, 'bad_rank', NULL),
    if(er_score IS NULL, 'no_score', NULL),
    if(list_bool_or([isnan(x) OR x < 0 OR x > 1 FOR x IN scores]), 'bad_score', NULL)
) AS reasons
FROM pair_rows
WHERE side IN ('er', 'truth') AND reasons <> ''
