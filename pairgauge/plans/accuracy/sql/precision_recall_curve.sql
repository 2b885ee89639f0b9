-- uses: classed_pairs
SELECT DISTINCT
    e.er_score + 0.0 AS cutoff,
    count(*) FILTER (t.is_matched) OVER accepted AS tp,
    count(*) FILTER (NOT t.is_matched) OVER accepted AS fp,
    count(*) FILTER (t.is_matched) OVER () - tp AS fn,
    count(*) FILTER (NOT t.is_matched) OVER () - fp AS tn,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    fp / nullif(fp + tn, 0) AS false_positive_rate
FROM classed_pairs
WHERE isfinite(e.er_score)
WINDOW accepted AS (ORDER BY e.er_score DESC)
