-- uses: classed_pairs
WITH days AS (
    SELECT
        e.feed,
        make_timestamp(epoch_us(e.scored_at))::DATE AS day,
        sum(is_tp)::BIGINT AS tp,
        sum(is_fp)::BIGINT AS fp,
        sum(is_fn)::BIGINT AS fn,
        sum(is_tn)::BIGINT AS tn
    FROM classed_pairs
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    (sum(tp + fp + fn + tn) OVER seven_days)::BIGINT AS week_pairs,
    sum(tp) OVER seven_days / nullif(sum(tp + fp) OVER seven_days, 0) AS week_precision,
    sum(tp) OVER seven_days / nullif(sum(tp + fn) OVER seven_days, 0) AS week_recall
FROM days
WINDOW seven_days AS (PARTITION BY feed ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
