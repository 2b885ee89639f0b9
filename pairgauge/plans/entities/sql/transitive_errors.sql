-- uses: linked_record_clusters
WITH clusters AS (SELECT * EXCLUDE (side) FROM linked_record_clusters WHERE side = 'er')
SELECT
    source_primary_key,
    target_primary_key,
    if(confirmed, 'wrongly_apart', 'wrongly_together') AS kind,
    EXISTS (
        FROM accepted_links AS link
        WHERE link.side = 'er' AND here = source_primary_key AND there = target_primary_key
    ) AS direct,
    coalesce(s.cluster_size, 1) AS source_cluster_size,
    coalesce(t.cluster_size, 1) AS target_cluster_size
FROM latest_rows
LEFT JOIN clusters AS s ON s.record_key = source_primary_key
LEFT JOIN clusters AS t ON t.record_key = target_primary_key
WHERE side = 'truth' AND keyed AND confirmed <> (
    coalesce(s.cluster_key, source_primary_key) = coalesce(t.cluster_key, target_primary_key)
)
