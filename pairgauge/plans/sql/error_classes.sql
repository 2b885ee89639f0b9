-- The class of each decision against each truth.
SELECT * FROM (
    VALUES (true, true, 'TP'), (true, false, 'FP'), (false, true, 'FN'), (false, false, 'TN')
) AS classes (accepted, positive, error_matrix)
