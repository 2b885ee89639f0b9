-- uses: classed_pairs, score_names
WITH deltas AS (
    SELECT
        score_name,
        error_matrix,
        isfinite(e.scores[place]) AND isfinite(t.scores[place]) AS comparable,
        if(comparable, e.scores[place] - t.scores[place], NULL) AS delta,
        if(abs(delta) > 1e-6, abs(delta), NULL) AS size
    FROM score_names LEFT JOIN classed_pairs ON true
)
SELECT
    score_name,
    count(error_matrix) - count(delta) AS not_comparable,
    count(*) FILTER (delta = 0) AS identical,
    count(*) FILTER (delta <> 0 AND size IS NULL) AS noise,
    count(size) FILTER (delta > 0) AS higher,
    count(size) FILTER (delta < 0) AS lower,
    avg(size) AS mean_change,
    median(size) AS median_change,
    max(size) AS max_change
FROM deltas
GROUP BY score_name
