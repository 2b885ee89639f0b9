-- uses: latest_rows
WITH resolved AS (
    SELECT
        side,
        source_primary_key,
        first(target_entity_id ORDER BY er_score DESC NULLS LAST, target_primary_key)
            FILTER (is_matched AND target_entity_id IS NOT NULL) AS entity_id,
        count(DISTINCT target_entity_id) FILTER (is_matched) AS entities
    FROM latest_rows
    WHERE keyed
    GROUP BY side, source_primary_key
)
SELECT
    source_primary_key,
    e.entity_id AS er_entity_id,
    t.entity_id AS truth_entity_id,
    e.entities AS er_entities,
    t.entities AS truth_entities,
    CASE
        WHEN e.entities = 0 THEN if(t.entities = 0, 'neither', 'only_truth')
        WHEN t.entities = 0 THEN 'only_er'
        ELSE if(er_entity_id = truth_entity_id, 'same', 'different')
    END AS outcome
FROM resolved AS e JOIN resolved AS t USING (source_primary_key)
WHERE e.side = 'er' AND t.side = 'truth'
