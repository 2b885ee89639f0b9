-- uses: classed_pairs
WITH traits AS (
    SELECT is_fp + is_fn AS is_error, [
        'feed=' || e.feed,
        'state=' || e.source_state,
        'week=' || date_trunc('week', make_timestamp(epoch_us(e.scored_at)))::DATE,
        'has_middle=' || (coalesce(e.source_middle_name, '') <> ''),
        'has_postal=' || (coalesce(e.source_postal_code, '') <> '')
    ] AS terms
    FROM classed_pairs
),
totals AS (SELECT count(*) AS all_pairs, sum(is_error) AS all_errors FROM traits),
slices AS (
    SELECT
        [terms[i + 1] FOR i IN range(5) IF (choice >> i) % 2 = 1] AS chosen,
        count(*) AS pairs,
        sum(is_error)::BIGINT AS errors
    FROM traits, range(1, 32) AS choices (choice)
    WHERE bit_count(choice) <= 3
    GROUP BY chosen
),
measured AS (
    SELECT
        array_to_string(chosen, ',') AS slice_name,
        pairs,
        errors,
        errors / pairs AS error_rate,
        (errors * all_pairs - pairs * all_errors) / all_pairs AS excess
    FROM slices, totals
    WHERE list_count(chosen) = len(chosen)
)
SELECT (row_number() OVER (ORDER BY excess DESC, slice_name))::INT AS slice_rank, *
FROM measured
WHERE excess > 0
QUALIFY slice_rank <= 50
