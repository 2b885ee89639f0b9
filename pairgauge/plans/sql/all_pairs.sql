-- Each keyed pair with its latest matcher row e and truth row t, of which one may be null.
-- uses: latest_rows, error_classes
SELECT source_primary_key, target_primary_key, e, t, error_matrix
FROM (
    SELECT
        source_primary_key,
        target_primary_key,
        any_value(r) FILTER (side = 'er') AS e,
        any_value(r) FILTER (side = 'truth') AS t
    FROM latest_rows AS r
    WHERE keyed AND side IN ('er', 'truth')
    GROUP BY ALL
)
LEFT JOIN error_classes ON accepted = e.is_matched AND positive = t.is_matched
