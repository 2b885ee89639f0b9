-- uses: entity_assignments
WITH shares AS (
    SELECT
        unnest(['split', 'merge']) AS kind,
        unnest([truth_entity_id, er_entity_id]) AS entity_id,
        unnest([er_entity_id, truth_entity_id]) AS counterpart,
        count(*) AS shared
    FROM entity_assignments
    WHERE outcome IN ('same', 'different')
    GROUP BY er_entity_id, truth_entity_id
)
SELECT
    kind,
    entity_id,
    sum(shared)::BIGINT AS sources,
    count(*) AS counterparts,
    first(counterpart ORDER BY shared DESC, counterpart) AS main_counterpart,
    sources - max(shared) AS stray_sources
FROM shares
GROUP BY kind, entity_id
HAVING counterparts > 1
