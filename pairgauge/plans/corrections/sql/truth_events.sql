-- Each keyed pair's latest reviewed row, which has no time of change, and its valid changes.
-- uses: latest_rows, valid_changes
SELECT * FROM latest_rows WHERE side = 'truth' AND keyed
UNION ALL BY NAME
SELECT * FROM valid_changes
