-- uses: all_pairs
SELECT
    count(*) FILTER (error_matrix = 'TP') AS tp,
    count(*) FILTER (error_matrix = 'FP') AS fp,
    count(*) FILTER (error_matrix = 'FN') AS fn,
    count(*) FILTER (error_matrix = 'TN') AS tn,
    count(*) FILTER (t IS NULL AND e.is_matched) AS extra_matched,
    count(*) FILTER (e IS NULL AND t.is_matched) AS missing_matched,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
    tp / nullif(tp + fn + missing_matched, 0) AS overall_recall,
    (tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0)
        AS mcc
FROM all_pairs
