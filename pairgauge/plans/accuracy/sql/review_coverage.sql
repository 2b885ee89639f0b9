-- uses: all_pairs
SELECT
    e.feed,
    e.status AS match_status_er,
    if(e.er_score BETWEEN 0 AND 1, least(floor(10 * e.er_score), 9), NULL)::INT AS score_band,
    count(*) AS pairs,
    count(t) AS reviewed,
    count(*) FILTER (error_matrix IN ('FP', 'FN')) AS errors,
    reviewed / pairs AS coverage,
    errors / nullif(reviewed, 0) AS error_rate,
    (pairs - reviewed) * error_rate AS unseen_errors
FROM all_pairs
WHERE e IS NOT NULL
GROUP BY e.feed, match_status_er, score_band
