-- uses: orphans
WITH described AS (
    SELECT
        side,
        [source_primary_key, target_primary_key] AS keys,
        [lower(trim(k, ' ')) FOR k IN keys] AS tidy_keys,
        [
            target_primary_key, r.source_first_name, r.source_last_name, r.source_address_line,
            r.source_city, r.source_middle_name, r.source_postal_code, r.source_state,
            r.source_suffix
        ] AS description
    FROM orphans
),
counterparts AS (
    SELECT a.keys, 1 AS priority
    FROM described AS a JOIN described AS b ON a.side <> b.side AND a.tidy_keys = b.tidy_keys
    UNION ALL
    SELECT a.keys, 2
    FROM described AS a JOIN described AS b ON a.side <> b.side AND a.keys = list_reverse(b.keys)
    UNION ALL
    SELECT a.keys, 3
    FROM described AS a
    JOIN described AS b ON a.side <> b.side AND a.description IS NOT DISTINCT FROM b.description
),
explained AS (
    SELECT keys, priority, count(*) AS fits
    FROM counterparts
    GROUP BY keys, priority
    QUALIFY priority = min(priority) OVER (PARTITION BY keys)
),
sources AS (
    SELECT source_primary_key, count(e) > 0 AND count(t) > 0 AS on_both_sides
    FROM all_pairs
    GROUP BY source_primary_key
)
SELECT
    source_primary_key,
    target_primary_key,
    side,
    coalesce(
        ['key_format', 'reversed', 'rekeyed'][priority],
        if(on_both_sides, 'other_candidates', 'source_absent')
    ) AS cause,
    coalesce(fits, 0) AS fits
FROM orphans
JOIN sources USING (source_primary_key)
LEFT JOIN explained ON keys = [source_primary_key, target_primary_key]
