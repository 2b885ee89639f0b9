-- pair_rows with the text of each value, as fingerprints see it, and its MD5. Very small and very
-- large scores are written with an exponent and the fewest digits that read back exactly.
-- uses: pair_rows
WITH spelled AS (
    SELECT *, [
        CASE
            WHEN isnan(x) THEN 'NaN'
            WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
            WHEN x = 0 OR (abs(x) >= 1e-3 AND abs(x) < 1e7) THEN x::VARCHAR
            ELSE regexp_replace(
                [
                    t FOR t IN [printf('%.' || n || 'e', x) FOR n IN range(1, 17)] IF t::DOUBLE = x
                ][1],
                'e\+?(-?)0*', 'E\1'
            )
        END
        FOR x IN scores
    ] AS score_texts
    FROM pair_rows
    WHERE side <> 'change'
)
SELECT
    *,
    [coalesce(t, '') FOR t IN texts || [score_texts[1], er_rank::VARCHAR] || score_texts[2:]]
        AS written,
    md5(array_to_string(written, '-')) AS fingerprint
FROM spelled
