-- uses: role_records, latest_rows
WITH fields AS (
    SELECT unnest(names) AS name, unnest(range(1, 9)) AS place
    FROM (
        SELECT [
            'address_line', 'city', 'first_name', 'last_name',
            'middle_name', 'postal_code', 'state', 'suffix'
        ] AS names
    )
),
keys AS (
    SELECT concat_ws(',', a.name, nullif(b.name, a.name)) AS blocking_key, a.place, b.place AS other
    FROM fields a JOIN fields b ON a.place <= b.place
),
records AS (SELECT * FROM role_records WHERE side = 'truth'),
blocks AS (
    SELECT blocking_key, count_if(role = 'source') * count_if(role = 'target') AS candidates
    FROM keys JOIN records ON attributes[place] IS NOT NULL AND attributes[other] IS NOT NULL
    GROUP BY blocking_key, attributes[place], attributes[other]
),
confirmed AS (
    SELECT s.attributes AS ours, t.attributes AS theirs, er.row_id IS NULL AS is_missing
    FROM latest_rows truth
    JOIN records s ON s.role = 'source' AND s.record_key = truth.source_primary_key
    JOIN records t ON t.role = 'target' AND t.record_key = truth.target_primary_key
    LEFT JOIN (FROM latest_rows WHERE side = 'er') er USING (source_primary_key, target_primary_key)
    WHERE truth.side = 'truth' AND truth.confirmed
),
counted AS (
    SELECT
        blocking_key,
        (
            SELECT coalesce(sum(candidates), 0) FROM blocks
            WHERE blocks.blocking_key = keys.blocking_key
        )::BIGINT AS candidates,
        count(is_missing) AS matches,
        count(*) FILTER (is_missing) AS recovered
    FROM keys LEFT JOIN confirmed ON ours[place] = theirs[place] AND ours[other] = theirs[other]
    GROUP BY blocking_key
)
SELECT
    *,
    matches / nullif((SELECT count(*) FROM confirmed), 0) AS completeness,
    1 - candidates / (
        SELECT count_if(role = 'source') * count_if(role = 'target') FROM records
    ) AS reduction_ratio
FROM counted
