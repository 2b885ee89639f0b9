-- uses: classed_pairs
WITH statuses AS (
    SELECT
        status_name,
        if(status_name = 'match_status_er', e.is_matched, t.is_matched) AS accepted,
        t.confirmed
    FROM (VALUES ('match_status_er'), ('match_status_manual')) AS names (status_name)
    LEFT JOIN classed_pairs ON true
),
counts AS (
    SELECT
        status_name,
        count(*) FILTER (accepted AND confirmed) AS both_yes,
        count(*) FILTER (NOT accepted AND NOT confirmed) AS both_no,
        count(*) FILTER (accepted AND NOT confirmed) AS status_only,
        count(*) FILTER (NOT accepted AND confirmed) AS review_only,
        count(accepted) - count(confirmed) AS no_verdict,
        avg((accepted = confirmed)::INT) AS agreement,
        avg(accepted::INT) FILTER (confirmed IS NOT NULL) AS a,
        avg(confirmed::INT) AS b,
        a * b + (1 - a) * (1 - b) AS chance
    FROM statuses
    GROUP BY status_name
)
SELECT * EXCLUDE (a, b, chance), (agreement - chance) / nullif(1 - chance, 0) AS kappa FROM counts
