-- uses: classed_pairs
WITH entities AS (
    SELECT
        e.target_entity_id,
        count(*) AS pairs,
        count(DISTINCT source_primary_key) AS sources,
        sum(is_fp)::BIGINT AS fp,
        sum(is_fn)::BIGINT AS fn,
        (fp + fn) / sum(fp + fn) OVER () AS error_share
    FROM classed_pairs
    GROUP BY e.target_entity_id
)
SELECT (row_number() OVER (ORDER BY fp + fn DESC, pairs, target_entity_id))::INT AS entity_rank, *
FROM entities
WHERE target_entity_id IS NOT NULL AND fp + fn > 0
QUALIFY entity_rank <= 100
