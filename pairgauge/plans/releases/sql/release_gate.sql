-- uses: version_decisions
SELECT
    if(grouping(feed) = 0, 'feed', 'all') AS level,
    feed,
    count(*) AS pairs,
    count(*) FILTER (class_before IN ('FP', 'FN') AND class_after IN ('TP', 'TN')) AS fixed,
    count(*) FILTER (class_before IN ('TP', 'TN') AND class_after IN ('FP', 'FN')) AS broken,
    2 * count(*) FILTER (class_before = 'TP')
        / sum(if(class_before = 'TP', 2, 1)) FILTER (class_before <> 'TN') AS f1_before,
    2 * count(*) FILTER (class_after = 'TP')
        / sum(if(class_after = 'TP', 2, 1)) FILTER (class_after <> 'TN') AS f1_after,
    (fixed - broken) ^ 2 / greatest(fixed + broken, 1) AS statistic,
    NOT (broken > fixed AND statistic > 3.841) AS passed
FROM version_decisions
WHERE class_before IS NOT NULL AND class_after IS NOT NULL
GROUP BY ROLLUP (feed)
