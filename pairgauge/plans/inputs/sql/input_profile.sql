-- uses: pair_rows, pair_columns
WITH cell_values AS (
    SELECT
        side,
        row_id,
        names[place] AS column_name,
        cells[place] AS cell,
        if(place <= 19, cell, NULL) AS text,
        if(place > 19, cell, NULL)::DOUBLE AS number
    FROM (VALUES ('er'), ('truth')) AS sides (side)
    LEFT JOIN pair_rows USING (side), pair_columns, range(1, 30) AS places (place)
)
SELECT
    side,
    column_name,
    count(row_id) AS total_rows,
    count(row_id) - count(cell) AS null_values,
    count(*) FILTER (text = '') AS empty_values,
    count(*) FILTER (isnan(number)) AS nan_values,
    count(DISTINCT cell) AS distinct_values,
    max(length(text))::INT AS max_length,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value
FROM cell_values
GROUP BY side, column_name
