-- uses: classed_pairs, score_names
WITH scored AS (
    SELECT score_name, e.scores[place] AS score, t.confirmed
    FROM classed_pairs, score_names
    WHERE isfinite(score) AND t.confirmed IS NOT NULL
),
placed AS (
    SELECT
        *,
        count(*) FILTER (NOT confirmed) OVER (PARTITION BY score_name ORDER BY score)
            - count(*) FILTER (NOT confirmed) OVER (PARTITION BY score_name, score) / 2 AS beaten,
        avg(confirmed::INT) OVER (PARTITION BY score_name ORDER BY score DESC) AS share_above
    FROM scored
)
SELECT
    score_name,
    count(*) FILTER (confirmed) AS matches,
    count(*) FILTER (NOT confirmed) AS non_matches,
    avg(beaten) FILTER (confirmed) / nullif(non_matches, 0) AS auc,
    if(non_matches > 0, avg(share_above) FILTER (confirmed), NULL) AS average_precision
FROM score_names LEFT JOIN placed USING (score_name)
GROUP BY score_name
