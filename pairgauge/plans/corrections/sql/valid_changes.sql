-- Each valid change once, with the UTC day on which it was made.
-- uses: pair_rows
SELECT DISTINCT ON (change_id) *, make_timestamp(epoch_us(changed_at))::DATE AS day
FROM pair_rows
WHERE side = 'change' AND keyed AND change_type IN ('upsert', 'delete')
