-- uses: fingerprinted_rows
SELECT side, row_id, key_columns, fingerprint AS md5_hash_concat_column
FROM fingerprinted_rows
WHERE side IN ('er', 'truth')
