"""Test that jobs can reuse one materialized full outer ``pair_up`` instead of each joining the inputs."""

import pytest

from pairgauge import pair_up
from pairgauge.plans.accuracy import confusion, coverage, ranking, triage, verdicts
from pairgauge.plans.entities import assignments
from pairgauge.plans.mismatches import cells, patterns
from pairgauge.plans.pairs import read_audit_inputs
from pairgauge.sources.exports import replace_table
from tests.support.compare import assert_same_table, run_sql_definition

JOBS = {
    "accuracy_by_segment": confusion.by_segment,
    "accuracy_trend": confusion.by_day,
    "recall_at_rank": ranking.recall_by_rank,
    "human_review_agreement": verdicts.verdict_agreement,
    "review_sample": triage.stratified_sample,
    "review_coverage": coverage.measure_coverage,
    "cell_differences": cells.classify_differences,
    "mismatch_patterns": patterns.rank_patterns,
    "worst_entities": assignments.rank_entities_by_errors,
}


@pytest.fixture(scope="module")
def stored_pairs(session, awkward_dir, tmp_path_factory):
    paired_df = pair_up(*read_audit_inputs(session, awkward_dir), how="full")
    return replace_table(paired_df, str(tmp_path_factory.mktemp("paired")))


@pytest.mark.parametrize("name", JOBS)
def test_job_on_materialized_pairs_matches_sql_definition(
    stored_pairs, awkward_dir, name
):
    assert_same_table(JOBS[name](stored_pairs), run_sql_definition(awkward_dir, name))
