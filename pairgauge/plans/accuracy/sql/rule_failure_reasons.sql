-- uses: rule_tests, pair_columns
WITH tests AS (
    SELECT
        unnest(['er_score_threshold', 'er_score_min'] || names[21:]) AS test_name,
        unnest(range(1, 12)) AS place
    FROM pair_columns
),
waived AS (
    SELECT
        *,
        [passes[i] OR i = place FOR i IN range(1, 12)] AS ok,
        ok[3] AND ok[11] AND (ok[1] OR list_bool_and(ok[2:])) AS accepted
    FROM tests LEFT JOIN rule_tests ON true
)
SELECT
    test_name,
    count(*) FILTER (error_matrix = 'FN' AND NOT passes[place]) AS fn_failing,
    count(*) FILTER (error_matrix = 'FN' AND tested[place] IS NULL) AS fn_null,
    count(*) FILTER (error_matrix = 'FN' AND accepted) AS fn_gained,
    count(*) FILTER (error_matrix = 'TN' AND accepted) AS fp_added
FROM waived
GROUP BY test_name
