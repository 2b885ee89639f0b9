-- Walks back from the surviving ids. An id that no walk reaches runs into a cycle.
WITH RECURSIVE newest AS (
    SELECT old_entity_id, new_entity_id
    FROM entity_merges
    WHERE old_entity_id <> new_entity_id
    QUALIFY row_number() OVER (
        PARTITION BY old_entity_id ORDER BY merged_at DESC, merge_id DESC
    ) = 1
),
resolved (retired, survivor, hops) AS (
    SELECT old_entity_id, new_entity_id, 1
    FROM newest
    WHERE new_entity_id NOT IN (SELECT old_entity_id FROM newest)
    UNION ALL
    SELECT old_entity_id, survivor, hops + 1 FROM resolved JOIN newest ON new_entity_id = retired
)
SELECT old_entity_id AS entity_id, survivor AS surviving_entity_id, hops, hops IS NULL AS cyclic
FROM newest LEFT JOIN resolved ON retired = old_entity_id
