-- The compared, extra and missing records of two audits: the default one of the matcher ('er'),
-- and that of the new version ('rerun'), which compares and names the first 21 columns.
-- uses: fingerprinted_rows, pair_columns
WITH audits (audit, digits, named) AS (VALUES ('er', 29, 24), ('rerun', 21, 21)),
matcher AS (
    SELECT side AS audit, key_columns, r AS e
    FROM fingerprinted_rows AS r
    WHERE side <> 'truth'
    QUALIFY row_number() OVER (
        PARTITION BY side, source_primary_key, target_primary_key ORDER BY row_id DESC
    ) = 1
),
truth AS (
    SELECT audit, key_columns, r AS t FROM fingerprinted_rows AS r, audits WHERE side = 'truth'
),
coded AS (
    SELECT
        *,
        CASE WHEN t IS NULL THEN false WHEN e IS NULL THEN true END AS extra_or_missing_flag,
        if(
            array_to_string(e.written[:digits], '-') = array_to_string(t.written[:digits], '-'),
            'Match', 'Mismatch'
        ) AS validation_status,
        if(extra_or_missing_flag IS NOT NULL, repeat('0', 21), array_to_string([
            CASE
                WHEN i IN (3, 5) THEN list_has_any(
                    regexp_split_to_array(e.cells[i], '[^a-z]+'),
                    regexp_split_to_array(t.cells[i], '[^a-z]+')
                ) IS TRUE
                ELSE e.cells[i] IS NOT DISTINCT FROM t.cells[i]
            END::INT
            FOR i IN range(1, digits + 1)
        ], '')) AS mismatches_code
    FROM matcher FULL JOIN truth USING (audit, key_columns) JOIN audits USING (audit)
)
SELECT
    coded.*,
    e.row_id AS er_row_id,
    t.row_id AS truth_row_id,
    names[:21] || ['match_status_er', 'match_status_manual', 'error_matrix'] AS lookup,
    [lookup[i] FOR i IN range(1, named + 1) IF mismatches_code[i] = '0'] AS differing,
    coalesce(array_to_string(differing, ','), '') AS mismatches_columns,
    (100 * len(differing) // named)::INT AS mismatch_deviation,
    CASE
        WHEN extra_or_missing_flag THEN 'Record Missing from ER Output'
        WHEN NOT extra_or_missing_flag THEN 'Extra Record in ER Output'
        WHEN mismatches_code NOT LIKE '%0%' THEN 'NA'
        WHEN mismatches_code[19] = '1' THEN 'Other columns mismatch'
        WHEN mismatches_code LIKE '%0%0%' THEN 'WE_PID and other column mismatch'
        ELSE 'Only WE_PID mismatch'
    END AS mismatch_type
FROM coded, pair_columns
WHERE extra_or_missing_flag IS NOT NULL OR validation_status = 'Match'
    OR (e.source_primary_key IS NOT NULL AND t.source_primary_key IS NOT NULL)
