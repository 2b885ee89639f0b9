-- uses: classed_pairs
WITH sources AS (
    SELECT
        unnest(['precision', 'recall', 'f1']) AS metric,
        unnest([sum(is_tp), sum(is_tp), sum(2 * is_tp)]) AS a,
        unnest([sum(is_tp + is_fp), sum(is_tp + is_fn), sum(2 * is_tp + is_fp + is_fn)]) AS b
    FROM classed_pairs
    GROUP BY source_primary_key
),
estimates AS (SELECT metric, sum(a) / nullif(sum(b), 0) AS estimate FROM sources GROUP BY metric),
margins AS (
    SELECT metric, estimate, 1.96 * sqrt(sum((a - estimate * b) ^ 2)) / sum(b) AS margin
    FROM sources JOIN estimates USING (metric)
    GROUP BY metric, estimate
)
SELECT
    metric,
    estimate,
    estimate - least(margin, estimate) AS lower,
    estimate + least(margin, 1 - estimate) AS upper
FROM (VALUES ('precision'), ('recall'), ('f1')) AS metrics (metric)
LEFT JOIN margins USING (metric)
