-- uses: compared_cells
SELECT
    column_name,
    count(differs) AS pairs,
    count(*) FILTER (differs) AS differing,
    count(*) FILTER (differs AND er_value IS NULL) AS null_in_er,
    count(*) FILTER (differs AND truth_value IS NULL) AS null_in_truth,
    differing / nullif(pairs, 0) AS rate,
    count(*) FILTER (differs AND is_error) AS differing_errors,
    differing_errors / nullif(differing, 0) AS error_rate_differing,
    count(*) FILTER (NOT differs AND is_error) / nullif(pairs - differing, 0) AS error_rate_equal
FROM (SELECT unnest(names[3:]) AS column_name FROM pair_columns)
LEFT JOIN compared_cells USING (column_name)
GROUP BY column_name
