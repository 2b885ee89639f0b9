-- Passes the smallest key along the links until no record learns of a smaller one.
-- uses: accepted_links
WITH RECURSIVE known (side, record_key, cluster_key) USING KEY (side, record_key) AS (
    SELECT DISTINCT side, here, here FROM accepted_links
    UNION ALL
    SELECT link.side, link.there, min(sender.cluster_key)
    FROM known AS sender
    JOIN accepted_links AS link ON link.side = sender.side AND link.here = sender.record_key
    JOIN recurring.known AS receiver ON receiver.side = link.side AND receiver.record_key = there
    WHERE sender.cluster_key < receiver.cluster_key
    GROUP BY link.side, link.there
)
SELECT *, count(*) OVER (PARTITION BY side, cluster_key) AS cluster_size FROM known
