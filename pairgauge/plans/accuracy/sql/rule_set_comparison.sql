-- uses: classed_pairs
WITH decisions AS (
    SELECT rule_set, e.is_matched AS accepted_now, t.is_matched AS positive, (
        e.er_rank = 1 AND e.suffix_score > 0 AND (
            e.er_score >= r.er_score_threshold
            OR e.er_score > r.er_score_min AND e.first_name_score >= r.first_name_score
            AND e.last_name_score >= r.last_name_score
            AND e.middle_name_score >= r.middle_name_score
            AND e.city_score >= r.city_score AND e.address_line_score > r.address_line_score
            AND e.state_score >= r.state_score AND e.postal_code_score >= r.postal_code_score
        )
    ) IS TRUE AS accepted
    FROM rule_sets AS r LEFT JOIN classed_pairs ON true
)
SELECT
    rule_set,
    count(*) FILTER (accepted AND positive) AS tp,
    count(*) FILTER (accepted AND NOT positive) AS fp,
    count(*) FILTER (NOT accepted AND positive) AS fn,
    count(*) FILTER (NOT accepted AND NOT positive) AS tn,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    count(*) FILTER (accepted <> accepted_now) AS changed,
    if(f1 IS NULL, NULL, rank() OVER (ORDER BY f1 DESC NULLS LAST))::INT AS f1_rank
FROM decisions
GROUP BY rule_set
