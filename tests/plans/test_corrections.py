from pyspark.sql import functions as F

from pairgauge.plans.corrections.revalidation import (
    IncrementalAuditStore,
    incremental_revalidation,
)
from pairgauge.plans.corrections.timeline import truth_history
from pairgauge.plans.corrections.upsert import TruthStore, truth_upsert
from pairgauge.schema import PAIR_COLUMNS, SOURCE_KEY
from pairgauge.sources.tables import read_table
from tests.support.compare import (
    assert_same_table,
    index_by_key,
    run_sql_definition,
    to_sorted_tuples,
)
from tests.support.failures import stopped_at_write
from tests.support.rows import (
    at,
    make_change_table,
    delete,
    append_rows,
    er_table,
    make_pair,
    truth_table,
    upsert,
)


def test_late_and_duplicate_changes_do_not_overwrite_newer_changes(spark, tmp_path):
    store = TruthStore(spark, str(tmp_path))
    store.initialize(
        truth_table(
            make_pair("kept", "t"), make_pair("gone", "t"), make_pair("back", "t")
        )
    )
    invalid_change = upsert("kept", "t", 9, change_type="UPSERT")
    first_batch = [
        delete("gone", "t", 5),
        delete("back", "t", 1),
        upsert("new", "t", 3),
        invalid_change,
    ]
    late_changes = [
        upsert("gone", "t", 4),
        upsert("back", "t", 2),
        delete("new", "t", 2),
    ]
    store.apply(make_change_table(*first_batch))
    store.apply(make_change_table(*first_batch, *late_changes))

    assert index_by_key(store.read(), SOURCE_KEY, "origin", "change_id") == {
        "kept": ("kept", None),
        "new": ("inserted", 3),
        "back": ("updated", 6),
    }
    assert to_sorted_tuples(store.quarantine(), "change_id", "change_type") == [
        (4, "UPSERT")
    ]


def test_interrupted_upsert_completes_on_rerun(spark, awkward_dir, tmp_path):
    with stopped_at_write(3, tmp_path):
        truth_upsert(spark, awkward_dir, str(tmp_path))
    merged_df = truth_upsert(spark, awkward_dir, str(tmp_path))
    assert_same_table(merged_df, run_sql_definition(awkward_dir, "truth_upsert"))


def test_revalidation_resumes_after_last_committed_batch(spark, awkward_dir, tmp_path):
    store = IncrementalAuditStore(str(tmp_path), er_table())
    max_change_id = (
        read_table(spark, awkward_dir, "review_changes")
        .agg(F.max("change_id"))
        .first()[0]
    )
    with stopped_at_write(3, tmp_path):
        incremental_revalidation(spark, awkward_dir, str(tmp_path), instalments=5)
    assert store.applied_through() < max_change_id

    resumed_df = incremental_revalidation(
        spark, awkward_dir, str(tmp_path), instalments=2
    )
    assert store.applied_through() == max_change_id
    assert_same_table(
        resumed_df, run_sql_definition(awkward_dir, "incremental_revalidation")
    )


def test_history_table_stores_full_row_for_each_version(spark, tmp_path):
    changes = [
        upsert("s", "t", 1),
        upsert("s", "t", 2, source_city="overruled"),
        upsert("s", "t", 2, source_city="oakby"),
        delete("s", "t", 3),
        delete("s", "t", 4),
        upsert("s", "t", 5, source_city="oakby"),
    ]
    append_rows(tmp_path, "reviewed_pairs", [make_pair("s", "t")])
    append_rows(tmp_path, "review_changes", changes)
    append_rows(tmp_path, "exception_pairs", [])
    truth_history(spark, str(tmp_path), str(tmp_path / "history"))

    history_df = spark.read.parquet(str(tmp_path / "history" / "versions"))
    assert set(PAIR_COLUMNS) <= set(history_df.columns)
    assert to_sorted_tuples(
        history_df, "version", "valid_from", "valid_to", "source_city"
    ) == [
        (1, None, at(hours=2), "elmby"),
        (2, at(hours=2), at(hours=3), "oakby"),
        (3, at(hours=5), None, "oakby"),
    ]
