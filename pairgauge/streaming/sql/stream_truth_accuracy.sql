-- uses: latest_rows, corrected_truth
SELECT
    e.feed,
    count(*) FILTER (e.is_matched AND t.is_matched) AS tp,
    count(*) FILTER (e.is_matched AND NOT t.is_matched) AS fp,
    count(*) FILTER (NOT e.is_matched AND t.is_matched) AS fn,
    count(*) FILTER (NOT e.is_matched AND NOT t.is_matched) AS tn,
    count(*) FILTER (t.is_matched IS NULL) AS unjudged,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM latest_rows AS e LEFT JOIN corrected_truth AS t USING (source_primary_key, target_primary_key)
WHERE e.side = 'er' AND e.keyed
GROUP BY e.feed
