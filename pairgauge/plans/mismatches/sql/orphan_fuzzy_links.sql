-- uses: orphans, single_bytes
WITH named AS (
    SELECT *, r.source_postal_code, lower(r.source_first_name || ' ' || r.source_last_name) AS name
    FROM orphans
    WHERE '' NOT IN (r.source_first_name, r.source_last_name, r.source_postal_code)
),
candidates AS (
    SELECT
        m.source_primary_key,
        target_primary_key,
        x.source_primary_key AS extra_key,
        array_to_string(list_distinct(split(m.name || x.name, '')), '') AS alphabet,
        levenshtein(translate(m.name, alphabet, stand_ins), translate(x.name, alphabet, stand_ins))
            AS edits
    FROM named AS m JOIN named AS x USING (target_primary_key, source_postal_code), single_bytes
    WHERE m.side = 'missing' AND x.side = 'extra'
)
SELECT
    source_primary_key,
    target_primary_key,
    first(extra_key ORDER BY edits, extra_key) AS extra_source_key,
    min(edits)::INT AS distance,
    count(*) AS fits
FROM candidates
WHERE edits <= 2
GROUP BY source_primary_key, target_primary_key
