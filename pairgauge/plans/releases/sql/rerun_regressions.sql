-- uses: version_decisions
SELECT * EXCLUDE (feed), CASE
    WHEN status_before IS NULL THEN 'added'
    WHEN status_after IS NULL THEN 'dropped'
    WHEN class_after IN ('TP', 'TN') THEN 'fixed'
    WHEN class_after IN ('FP', 'FN') THEN 'broken'
    ELSE 'unjudged'
END AS effect
FROM version_decisions
WHERE status_before IS DISTINCT FROM status_after
