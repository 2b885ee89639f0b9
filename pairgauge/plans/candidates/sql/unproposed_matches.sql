-- uses: role_records, latest_rows
WITH sources AS (FROM role_records WHERE side = 'er' AND role = 'source'),
targets AS (FROM role_records WHERE side = 'er' AND role = 'target'),
proposed AS (
    SELECT source_primary_key AS source, target_primary_key AS target, entity
    FROM latest_rows JOIN targets ON record_key = target_primary_key
    WHERE latest_rows.side = 'er' AND keyed
),
near AS (
    (
        SELECT s.record_key AS source, t.record_key AS target
        FROM sources s JOIN targets t ON s.attributes[1] = t.attributes[1]
        UNION
        SELECT s.record_key, t.record_key
        FROM sources s JOIN targets t ON s.attributes[6] = t.attributes[6]
    )
    EXCEPT SELECT source, target FROM proposed
    EXCEPT SELECT target, source FROM proposed
)
SELECT
    near.source AS source_primary_key,
    near.target AS target_primary_key,
    t.entity AS target_entity_id,
    len([1 FOR x IN list_zip(s.attributes, t.attributes) IF x[1] = x[2]])::INT AS agreeing_fields,
    EXISTS (FROM proposed p WHERE p.source = near.source AND p.entity = t.entity) AS entity_proposed,
    CASE truth.confirmed WHEN true THEN 'match' WHEN false THEN 'no match' END AS verdict
FROM near
JOIN sources s ON s.record_key = near.source
JOIN targets t ON t.record_key = near.target
LEFT JOIN (FROM latest_rows WHERE side = 'truth') truth
    ON truth.source_primary_key = near.source AND truth.target_primary_key = near.target
WHERE near.source <> near.target
    AND list_has_any(s.first_words, t.first_words) AND list_has_any(s.last_words, t.last_words)
