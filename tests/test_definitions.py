"""Check that every query with a SQL definition matches that definition's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from pairgauge.catalog import QUERIES
from pairgauge.definitions import get_definition_names
from pairgauge.operators.skew import HOT_KEY_ROWS_SETTING
from pairgauge.sources.storage import scratch_scope
from tests.support.compare import assert_same_table, run_sql_definition
from tests.support.plans import CLUSTER_SETTINGS

# The last column of these results is the run timestamp, so their SQL definitions omit it.
TIMESTAMPED_QUERIES = {
    "validation_run": "audit_result",
    "validation_report": "audit_report",
    "validation_custom_config": "rerun_audit_report",
}
QUERIES_WITH_SQL_DEFINITION = [
    name
    for name in QUERIES
    if name in get_definition_names() or name in TIMESTAMPED_QUERIES
]

# Summaries that return rows even for empty input, and jobs that iterate or persist tables.
SENSITIVE_TO_EMPTY_INPUT = [
    "validation_run",
    "validation_stage_counts",
    "input_profile",
    "accuracy_summary",
    "accuracy_by_segment",
    "accuracy_confidence_intervals",
    "rule_set_comparison",
    "rule_failure_reasons",
    "score_separation",
    "recall_at_rank",
    "human_review_agreement",
    "error_slices",
    "column_mismatch_rates",
    "score_deltas",
    "entity_cluster_metrics",
    "false_link_bridges",
    "surviving_entity_ids",
    "release_gate",
    "incremental_revalidation",
    "stream_review_lag",
]
CASES = [
    *product(["sample_dir", "awkward_dir"], QUERIES_WITH_SQL_DEFINITION),
    *product(["empty_dir"], SENSITIVE_TO_EMPTY_INPUT),
]

# The edge-case tables also simulate large tables with hot keys, read in a time zone far from UTC.
SETTINGS = {
    "awkward_dir": {
        **CLUSTER_SETTINGS,
        HOT_KEY_ROWS_SETTING: 8,
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
}


def compare_with_definition(spark, settings, data_dir, name):
    for key, value in settings.items():
        spark.conf.set(key, value)
    with scratch_scope(spark):
        result_df = QUERIES[name](spark, data_dir)
        if name in TIMESTAMPED_QUERIES:
            result_df = result_df.drop("batch_id")
        assert_same_table(
            result_df, run_sql_definition(data_dir, TIMESTAMPED_QUERIES.get(name, name))
        )


@pytest.fixture(scope="module")
def comparisons(request, session):
    """Run the selected cases concurrently, since a small query uses only one core."""
    items = (item for item in request.session.items if item.module is request.module)
    pool, futures = ThreadPoolExecutor(4), {}
    for dir_fixture, name in (item.callspec.params["case"] for item in items):
        args = (
            session.newSession(),
            SETTINGS.get(dir_fixture, {}),
            request.getfixturevalue(dir_fixture),
        )
        futures[dir_fixture, name] = pool.submit(compare_with_definition, *args, name)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql_definition(comparisons, case):
    comparisons[case].result()
