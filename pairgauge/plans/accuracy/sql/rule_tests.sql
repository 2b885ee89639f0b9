-- The outcomes of the rule's eleven tests on the latest row of each keyed matcher pair: the two
-- tests of the overall score, the rank, and the eight components in column order.
-- uses: all_pairs
SELECT
    error_matrix,
    [e.er_score, e.er_score, e.er_rank] || e.scores[2:] AS tested,
    [outcome IS TRUE FOR outcome IN [
        e.er_score >= 0.8, e.er_score > 0.6, e.er_rank = 1,
        e.first_name_score >= 0.12, e.last_name_score >= 0.12, e.middle_name_score >= 0.02,
        e.city_score >= 0.08, e.address_line_score > 0.14, e.state_score >= 0.05,
        e.postal_code_score >= 0.11, e.suffix_score > 0
    ]] AS passes
FROM all_pairs
WHERE e IS NOT NULL
