-- uses: entity_assignments
WITH sizes AS (
    SELECT
        count(*) OVER (PARTITION BY er_entity_id) AS er_size,
        count(*) OVER (PARTITION BY truth_entity_id) AS truth_size,
        count(*) OVER (PARTITION BY er_entity_id, truth_entity_id) AS shared_size
    FROM entity_assignments
    WHERE outcome IN ('same', 'different')
),
measures AS (
    SELECT
        count(*) AS sources,
        coalesce(sum(er_size - 1) // 2, 0)::BIGINT AS er_links,
        coalesce(sum(truth_size - 1) // 2, 0)::BIGINT AS truth_links,
        coalesce(sum(shared_size - 1) // 2, 0)::BIGINT AS shared_links,
        shared_links / nullif(er_links, 0) AS pairwise_precision,
        shared_links / nullif(truth_links, 0) AS pairwise_recall,
        avg(shared_size / er_size) AS bcubed_precision,
        avg(shared_size / truth_size) AS bcubed_recall,
        er_links::DOUBLE * truth_links / nullif(sources * (sources - 1) / 2, 0) AS by_chance,
        (shared_links - by_chance) / nullif((er_links + truth_links) / 2 - by_chance, 0)
            AS adjusted_rand
    FROM sizes
)
SELECT * EXCLUDE (by_chance) FROM measures
