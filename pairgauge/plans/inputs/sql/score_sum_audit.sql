-- uses: latest_rows
SELECT
    source_primary_key,
    target_primary_key,
    feed,
    er_score,
    list_reduce([coalesce(x, 0) FOR x IN scores[2:]], lambda total, x: total + x) AS component_sum,
    CASE
        WHEN (isfinite(er_score) AND isfinite(component_sum)) IS NOT TRUE THEN 'not_finite'
        WHEN abs(er_score - component_sum) <= 0.0045 THEN NULL
        WHEN abs(er_score / 100 - component_sum) <= 0.0045 THEN 'percent_scale'
        ELSE if(er_score > component_sum, 'above_sum', 'below_sum')
    END AS fault,
    rule_holds <> ((
        er_rank = 1 AND suffix_score > 0
        AND (component_sum >= 0.8 OR component_sum > 0.6 AND components_pass)
    ) IS TRUE) AS status_changes
FROM latest_rows
WHERE side = 'er' AND keyed AND fault IS NOT NULL
