-- uses: latest_rows, score_names
WITH scored AS (
    SELECT
        feed,
        score_name,
        if(isfinite(scores[place]), scores[place], NULL) AS score,
        if(side = 'er', score, NULL) AS earlier,
        if(side = 'rerun', score, NULL) AS later
    FROM latest_rows, score_names
    WHERE keyed AND side <> 'truth'
),
gaps AS (
    SELECT *, abs(
        count(earlier) OVER so_far / nullif(count(earlier) OVER whole, 0)
        - count(later) OVER so_far / nullif(count(later) OVER whole, 0)
    ) AS gap
    FROM scored
    WINDOW
        whole AS (PARTITION BY feed, score_name),
        so_far AS (PARTITION BY feed, score_name ORDER BY score)
)
SELECT
    feed,
    score_name,
    count(earlier) AS n_before,
    count(later) AS n_after,
    avg(earlier) AS mean_before,
    avg(later) AS mean_after,
    max(gap) AS ks
FROM gaps
GROUP BY feed, score_name
