-- uses: classed_pairs, surviving_entity_ids
SELECT
    source_primary_key,
    target_primary_key,
    e.target_entity_id AS er_entity_id,
    t.target_entity_id AS truth_entity_id,
    if(a.entity_id IS NULL, er_entity_id, a.surviving_entity_id) AS er_survivor,
    if(b.entity_id IS NULL, truth_entity_id, b.surviving_entity_id) AS truth_survivor,
    CASE
        WHEN er_entity_id IS NULL OR truth_entity_id IS NULL THEN 'absent_id'
        WHEN a.cyclic OR b.cyclic THEN 'merge_cycle'
        WHEN er_survivor = truth_survivor THEN 'merged'
        ELSE 'different_entity'
    END AS cause
FROM classed_pairs
LEFT JOIN surviving_entity_ids AS a ON a.entity_id = e.target_entity_id
LEFT JOIN surviving_entity_ids AS b ON b.entity_id = t.target_entity_id
WHERE er_entity_id IS DISTINCT FROM truth_entity_id
