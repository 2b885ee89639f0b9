-- uses: classed_pairs
SELECT
    ['feed_state', 'feed', 'state', 'all'][grouping(feed, state) + 1] AS level,
    feed,
    state,
    count(*) FILTER (error_matrix = 'TP') AS tp,
    count(*) FILTER (error_matrix = 'FP') AS fp,
    count(*) FILTER (error_matrix = 'FN') AS fn,
    count(*) FILTER (error_matrix = 'TN') AS tn,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT e.feed, nullif(lower(e.source_state), '') AS state, error_matrix FROM classed_pairs)
GROUP BY CUBE (feed, state)
