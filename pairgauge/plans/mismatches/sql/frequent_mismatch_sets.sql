-- Tries each of the 2 ^ 17 sets of columns, written as bit masks.
-- uses: classed_pairs, pair_columns
WITH patterns AS (
    SELECT
        list_sum([
            (e.cells[i + 3] IS DISTINCT FROM t.cells[i + 3])::BIGINT << i FOR i IN range(17)
        ])::BIGINT AS pattern,
        count(*) AS pairs
    FROM classed_pairs
    GROUP BY pattern
),
supports AS (
    SELECT subset, sum(pairs)::BIGINT AS support
    FROM range(1 << 17) AS subsets (subset) JOIN patterns ON pattern & subset = subset
    GROUP BY subset
),
singles AS (
    SELECT map(list(subset), list(support)) AS support_of FROM supports WHERE bit_count(subset) <= 1
),
frequent AS (
    SELECT *, support_of[0] AS n, [i FOR i IN range(17) IF (subset >> i) % 2 = 1] AS members
    FROM supports, singles
    WHERE bit_count(subset) >= 2 AND support * 2000 >= n
)
SELECT
    array_to_string([names[i + 3] FOR i IN members], ',') AS column_set,
    len(members)::INT AS set_size,
    support,
    support / n / list_product([support_of[1 << i] / n FOR i IN members]) AS lift
FROM frequent, pair_columns
