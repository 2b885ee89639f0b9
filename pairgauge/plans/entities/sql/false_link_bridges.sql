-- Walks from the source of each false positive along all other links.
-- uses: linked_record_clusters, classed_pairs
WITH RECURSIVE false_links AS (
    SELECT e.row_id AS removed, source_primary_key, target_primary_key
    FROM classed_pairs
    WHERE error_matrix = 'FP'
),
walks (removed, reached) AS (
    SELECT removed, source_primary_key FROM false_links
    UNION
    SELECT removed, there
    FROM walks JOIN accepted_links ON side = 'er' AND here = reached AND row_id <> removed
)
SELECT
    source_primary_key,
    target_primary_key,
    cluster_size,
    count(*) < cluster_size AS is_bridge,
    if(is_bridge, count(*), NULL) AS source_side,
    cluster_size - source_side AS target_side
FROM false_links
JOIN walks USING (removed)
JOIN linked_record_clusters ON side = 'er' AND record_key = source_primary_key
GROUP BY source_primary_key, target_primary_key, cluster_size
