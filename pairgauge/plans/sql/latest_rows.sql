-- The row with the highest id of each pair in each table, where null keys equal each other.
-- uses: pair_rows
SELECT * FROM pair_rows
WHERE side <> 'change'
QUALIFY row_number() OVER (
    PARTITION BY side, source_primary_key, target_primary_key ORDER BY row_id DESC
) = 1
