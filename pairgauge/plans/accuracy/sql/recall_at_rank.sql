-- uses: all_pairs
WITH confirmed_sources AS (
    SELECT source_primary_key, min(e.er_rank) FILTER (e.er_rank >= 1) AS best
    FROM all_pairs
    WHERE t.confirmed
    GROUP BY source_primary_key
)
SELECT
    k,
    count(source_primary_key) AS sources,
    sources - count(best) AS unranked,
    count(*) FILTER (best <= k) AS hits,
    hits / nullif(sources, 0) AS recall,
    sum(if(best <= k, 1 / best, 0)) / nullif(sources, 0) AS mrr
FROM (VALUES (1), (2), (3), (5), (10)) AS cutoffs (k) LEFT JOIN confirmed_sources ON true
GROUP BY k
