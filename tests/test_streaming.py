"""Check that streaming results match their SQL definitions regardless of arrival order or batching."""

import pytest
from pyspark.sql import functions as F

from pairgauge.catalog import QUERIES
from pairgauge.schema import (
    CHANGE_TABLE,
    ER_TABLE,
    EXCEPTION_TABLE,
    SOURCE_KEY,
    TRUTH_TABLE,
)
from pairgauge.sources.tables import STREAM_BATCH_SETTING, stream_table
from pairgauge.streaming.truth_accuracy import start_truth_accuracy
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_same_table,
    index_by_key,
    run_sql_definition,
    to_sorted_tuples,
)
from tests.support.failures import stopped_at_write
from tests.support.rows import (
    at,
    delete,
    append_rows,
    er_table,
    make_pair,
    truth_table,
    upsert,
)

STREAMED_TABLES = {
    "stream_error_matrix": [ER_TABLE],
    "stream_reconcile": [ER_TABLE, TRUTH_TABLE],
    "stream_match_rate": [ER_TABLE],
    "stream_truth_accuracy": [CHANGE_TABLE],
    "stream_review_lag": [ER_TABLE, TRUTH_TABLE],
}


@pytest.fixture
def catch_up(spark, tmp_path):
    """Provide a function that starts or restarts a query on ``tmp_path`` and returns its result."""
    return lambda name: QUERIES[name](spark, str(tmp_path), str(tmp_path / "job"))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_recovers_from_partial_and_unacknowledged_writes(catch_up, tmp_path, name):
    tables = generate_edge_case_tables(seed=1)
    for table, rows in tables.items():
        append_rows(
            tmp_path, table, rows[::2] if table in STREAMED_TABLES[name] else rows
        )
    catch_up(name)

    for table in STREAMED_TABLES[name]:
        append_rows(tmp_path, table, tables[table][1::2] + tables[table][:40])
    for committed in (False, True):
        with stopped_at_write(1, tmp_path, committed):
            catch_up(name)
    assert_same_table(catch_up(name), run_sql_definition(tmp_path, name))


def test_unmatched_pair_is_reconciled_when_counterpart_arrives(
    spark, catch_up, tmp_path
):
    append_rows(tmp_path, EXCEPTION_TABLE, [])
    append_rows(tmp_path, ER_TABLE, [make_pair("a", "t"), make_pair(None, "t")])
    append_rows(tmp_path, TRUTH_TABLE, [make_pair("b", "t")])
    assert index_by_key(catch_up("stream_reconcile"), SOURCE_KEY, "mismatch_type") == {
        "a": "Extra Record in ER Output",
        "b": "Record Missing from ER Output",
    }

    append_rows(
        tmp_path,
        ER_TABLE,
        [make_pair("b", "t", row_id=3), make_pair("a", "t", row_id=0, er_rank=2)],
    )
    append_rows(
        tmp_path,
        TRUTH_TABLE,
        [make_pair("a", "t", row_id=2), make_pair("c", None, row_id=3)],
    )
    mismatch_types = index_by_key(
        catch_up("stream_reconcile"), SOURCE_KEY, "mismatch_type"
    )
    assert mismatch_types == {"a": "NA", "b": "NA"}
    null_key_df = spark.read.parquet(str(tmp_path / "job" / "unkeyed"))
    assert to_sorted_tuples(null_key_df, "side", "row_id") == [("er", 2), ("truth", 3)]


def test_late_review_updates_only_scoring_events_in_preceding_week(catch_up, tmp_path):
    append_rows(
        tmp_path,
        ER_TABLE,
        [make_pair("s", "t", scored_at=at(days=day)) for day in (0, 3, 10, 12)],
    )
    append_rows(
        tmp_path,
        TRUTH_TABLE,
        [make_pair("s", "t", reviewed_at=at(days=day)) for day in (17, 19)],
    )
    catch_up("stream_review_lag")

    append_rows(
        tmp_path, TRUTH_TABLE, [make_pair("s", "t", row_id=3, reviewed_at=at(days=10))]
    )
    lag_df = catch_up("stream_review_lag").withColumn(
        "days", F.col("lag_seconds") / 86_400
    )
    actual = index_by_key(lag_df, "row_id", "timely_reviews", "days")
    assert actual == {1: (0, None), 2: (1, 7), 3: (2, 0), 4: (2, 5)}


def test_match_rate_counts_late_events_and_ignores_duplicates(catch_up, tmp_path):
    for days in ([30], [1, 25, 30]):
        rows = [make_pair("s", "t", row_id=day, scored_at=at(days=day)) for day in days]
        append_rows(tmp_path, ER_TABLE, rows)
        windows_df = catch_up("stream_match_rate")
    assert windows_df.agg(F.sum("scorings")).first()[0] == 4 * 3


def test_processes_backlog_in_multiple_batches_without_state_store(
    catch_up, tmp_path, configure
):
    configure({STREAM_BATCH_SETTING: 1})
    for table, rows in generate_edge_case_tables().items():
        for part in range(3):
            append_rows(tmp_path, table, rows[part::3])
    assert_same_table(
        catch_up("stream_reconcile"), run_sql_definition(tmp_path, "stream_reconcile")
    )
    checkpoint_dir = tmp_path / "job" / "checkpoints" / "result"
    assert (checkpoint_dir / "commits" / "2").exists()
    assert not (checkpoint_dir / "state").exists()


def test_restart_does_not_rewrite_statuses(catch_up, tmp_path):
    append_rows(
        tmp_path, TRUTH_TABLE, [make_pair("a", "t"), make_pair("b", "t", er_rank=2)]
    )
    append_rows(tmp_path, ER_TABLE, [make_pair("a", "t")])
    catch_up("stream_error_matrix")
    status_paths = set((tmp_path / "job" / "statuses").rglob("*"))

    append_rows(tmp_path, ER_TABLE, [make_pair("b", "t", row_id=2)])
    classes = index_by_key(catch_up("stream_error_matrix"), SOURCE_KEY, "error_matrix")
    assert classes == {"a": "TP", "b": "FP"}
    assert set((tmp_path / "job" / "statuses").rglob("*")) == status_paths


def test_running_job_publishes_counts_after_each_batch(spark, tmp_path):
    append_rows(tmp_path, CHANGE_TABLE, [])
    job = start_truth_accuracy(
        stream_table(spark, str(tmp_path), CHANGE_TABLE),
        er_table(make_pair("s", "t")),
        truth_table(make_pair("s", "t")),
        None,
        str(tmp_path / "job"),
        trigger={"processingTime": "100 milliseconds"},
    )

    def apply_and_get_counts(change):
        append_rows(tmp_path, CHANGE_TABLE, [change])
        job.queries[0].processAllAvailable()
        return to_sorted_tuples(job.result(), "tp", "fp", "unjudged")

    try:
        assert to_sorted_tuples(job.result(), "tp", "fp", "unjudged") == [(1, 0, 0)]
        assert apply_and_get_counts(upsert("s", "t", 2, change_id=1, er_rank=2)) == [
            (0, 1, 0)
        ]
        assert apply_and_get_counts(delete("s", "t", 1, change_id=2)) == [(0, 1, 0)]
        assert apply_and_get_counts(delete("s", "t", 3, change_id=3)) == [(0, 0, 1)]
    finally:
        job.stop()
