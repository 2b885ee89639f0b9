-- The nine scores, with their place in the scores of pair_rows.
-- uses: pair_columns
SELECT unnest([names[20]] || names[22:29]) AS score_name, unnest(range(1, 10)) AS place
FROM pair_columns
