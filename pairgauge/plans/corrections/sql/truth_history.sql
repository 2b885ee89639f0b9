-- uses: truth_events
WITH decisive AS (
    SELECT *, if(change_type = 'delete', NULL, cells || [human_review]) AS content
    FROM truth_events
    QUALIFY row_number() OVER (
        PARTITION BY source_primary_key, target_primary_key, changed_at ORDER BY change_id DESC
    ) = 1
),
effective AS (
    SELECT * FROM decisive
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY source_primary_key, target_primary_key ORDER BY changed_at NULLS FIRST
    )
)
SELECT
    source_primary_key,
    target_primary_key,
    (count(content) OVER in_time)::INT AS version,
    changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to,
    target_entity_id,
    er_score,
    human_review,
    status AS match_status_manual
FROM effective
WINDOW in_time AS (
    PARTITION BY source_primary_key, target_primary_key ORDER BY changed_at NULLS FIRST
)
QUALIFY content IS NOT NULL
