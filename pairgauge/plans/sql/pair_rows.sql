-- Every row of the tables with pair columns. pair holds those columns, cells their values as
-- text, and status what the standard rule and, for truth and changes, the exception list decide.
WITH all_rows AS (
    SELECT 'er' AS side, * FROM er_pairs
    UNION ALL BY NAME SELECT 'rerun' AS side, * FROM er_rerun
    UNION ALL BY NAME SELECT 'truth' AS side, * FROM reviewed_pairs
    UNION ALL BY NAME SELECT 'change' AS side, * FROM review_changes
),
packed AS (
    SELECT
        *,
        struct_pack(*COLUMNS('^(source|target|er)_|_score$')) AS pair,
        [*COLUMNS('^(source|target)_')] AS texts,
        [*COLUMNS('_score$')] AS scores
    FROM all_rows
),
exceptions AS (SELECT DISTINCT *, true AS listed FROM exception_pairs)
SELECT
    packed.*,
    source_primary_key IS NOT NULL AND target_primary_key IS NOT NULL AS keyed,
    concat(source_primary_key, '-', target_primary_key) AS key_columns,
    texts || [(x + 0.0)::VARCHAR FOR x IN [er_score, er_rank] || scores[2:]] AS cells,
    first_name_score >= 0.12 AND last_name_score >= 0.12 AND middle_name_score >= 0.02
        AND city_score >= 0.08 AND address_line_score > 0.14 AND state_score >= 0.05
        AND postal_code_score >= 0.11 AS components_pass,
    er_score > 0.6 AND components_pass AS supported,
    (er_rank = 1 AND suffix_score > 0 AND (er_score >= 0.8 OR supported)) IS TRUE AS rule_holds,
    rule_holds <> (side IN ('truth', 'change') AND listed IS TRUE) AS is_matched,
    if(is_matched, 'Matched', 'NOT Matched') AS status,
    CASE lower(trim(human_review, ' ')) WHEN 'match' THEN true WHEN 'no match' THEN false END
        AS confirmed
FROM packed LEFT JOIN exceptions USING (source_primary_key, target_primary_key)
