"""Test job behavior on large and skewed tables, and recovery from lost shuffle output."""

from dataclasses import asdict

import pytest
from pyspark.sql import functions as F

from pairgauge import RecordComparison, pair_up
from pairgauge.catalog import QUERIES
from pairgauge.operators.skew import HOT_KEY_ROWS_SETTING
from pairgauge.plans.accuracy.rules import compare_rule_sets
from pairgauge.plans.audit.reconcile import select_audit_columns, reconcile
from pairgauge.plans.audit.validation import run_folder_audit
from pairgauge.plans.pairs import read_audit_inputs
from pairgauge.schema import REVIEW, ROW_ID, SOURCE_KEY, TARGET_KEY, TRUTH_TABLE
from pairgauge.sources.tables import read_table
from tests.support.compare import assert_same_table, run_sql_definition
from tests.support.failures import losing_shuffles
from tests.support.plans import (
    get_final_plan,
    measure_largest_task_share,
    measure_shuffle_bytes,
)
from tests.support.rows import ACCEPTED_PAIR


@pytest.mark.usefixtures("as_on_a_cluster")
def test_record_audit_scans_and_sorts_each_side_once_with_single_join(spark, small_dir):
    plan = get_final_plan(run_folder_audit(spark, small_dir).result)
    assert plan.count("FileScan") == 3
    assert plan.count("Exchange") == 3
    assert plan.count("Sort [") == 2
    assert plan.count("Join") == 1
    assert "Python" not in plan


@pytest.mark.usefixtures("as_on_a_cluster")
def test_mismatch_summary_shuffles_less_than_full_record_comparison(spark, sample_dir):
    full_rows_df = RecordComparison(*read_audit_inputs(spark, sample_dir)).records()
    summary_df = QUERIES["mismatch_summary"](spark, sample_dir)
    assert measure_shuffle_bytes(summary_df) < 0.75 * measure_shuffle_bytes(
        full_rows_df
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hash_only_comparison_prunes_value_columns_from_shuffle(spark, sample_dir):
    records_df = RecordComparison(*read_audit_inputs(spark, sample_dir)).records()
    assert measure_shuffle_bytes(
        records_df.select("validation_status")
    ) < 0.5 * measure_shuffle_bytes(records_df)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_pair_audit_shuffles_each_table_once(spark, small_dir):
    plan = get_final_plan(QUERIES["reconcile_pairs"](spark, small_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 3


@pytest.mark.usefixtures("as_on_a_cluster")
def test_pair_audit_shuffles_less_than_full_row_join(spark, sample_dir):
    inputs = read_audit_inputs(spark, sample_dir)
    full_rows_df = select_audit_columns(pair_up(*inputs, how="full"))
    assert measure_shuffle_bytes(reconcile(*inputs)) < 0.85 * measure_shuffle_bytes(
        full_rows_df
    )


def test_deduplication_does_not_buffer_truth_rows_in_aggregate(spark, small_dir):
    plan_lines = get_final_plan(run_folder_audit(spark, small_dir).result).splitlines()
    assert not [
        line for line in plan_lines if "Aggregate" in line and "er_score_truth" in line
    ]


def test_counts_after_save_trigger_no_extra_spark_job(spark, awkward_dir, tmp_path):
    audit = run_folder_audit(spark, awkward_dir)
    audit.save(str(tmp_path))
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())
    [expected_counts] = run_sql_definition(
        awkward_dir, "validation_stage_counts"
    ).to_pylist()
    assert asdict(audit.counts()) == expected_counts
    assert max(tracker.getJobIdsForGroup()) == last_job_id


def test_version_comparison_scans_truth_table_once(spark, small_dir, configure):
    configure(
        {"spark.sql.exchange.reuse": False, "spark.sql.maxMetadataStringLength": 10_000}
    )
    assert (
        get_final_plan(QUERIES["rerun_regressions"](spark, small_dir)).count(
            TRUTH_TABLE
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["accuracy_summary", "rerun_regressions", "entity_assignments"]
)
def test_match_decision_jobs_prune_name_and_address_columns(
    spark, small_dir, configure, name
):
    configure({"spark.sql.debug.maxToStringFields": 100})
    plan = get_final_plan(QUERIES[name](spark, small_dir))
    assert "source_first_name" not in plan
    assert "target_address_line" not in plan


@pytest.mark.parametrize("merge_copies", [False, True])
def test_hot_key_is_distributed_across_tasks(spark, configure, merge_copies):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            HOT_KEY_ROWS_SETTING: 1_000,
        }
    )
    id_col = F.col("id")
    skewed_df = spark.range(30_000, numPartitions=8).withColumns(
        {name: F.lit(value) for name, value in ACCEPTED_PAIR.items()}
        | {
            ROW_ID: id_col,
            SOURCE_KEY: F.when(id_col % 3 == 0, "hot").otherwise(id_col.cast("string")),
            TARGET_KEY: F.lit("hub"),
            REVIEW: id_col.cast("string"),
        }
    )
    records_df = (
        RecordComparison(skewed_df, skewed_df).records(merge_copies).select(REVIEW)
    )
    assert records_df.count() == 30_000
    assert measure_largest_task_share(records_df) < 0.15


@pytest.mark.usefixtures("as_on_a_cluster")
def test_results_and_counts_are_correct_after_shuffle_output_loss(
    spark, awkward_dir, configure, tmp_path
):
    configure({HOT_KEY_ROWS_SETTING: 8})
    with losing_shuffles(spark):
        audit = run_folder_audit(spark, awkward_dir)
        saved_df = audit.save(str(tmp_path)).drop("batch_id")
        bridges = QUERIES["false_link_bridges"](spark, awkward_dir).toArrow()

    assert_same_table(saved_df, run_sql_definition(awkward_dir, "audit_result"))
    assert_same_table(bridges, run_sql_definition(awkward_dir, "false_link_bridges"))
    [expected_counts] = run_sql_definition(
        awkward_dir, "validation_stage_counts"
    ).to_pylist()
    assert asdict(audit.counts()) == expected_counts


def test_batched_rule_set_comparison_matches_sql_definition(spark, awkward_dir):
    paired_df = pair_up(*read_audit_inputs(spark, awkward_dir))
    comparison_df = compare_rule_sets(
        paired_df, read_table(spark, awkward_dir, "rule_sets"), 4
    )
    assert_same_table(
        comparison_df, run_sql_definition(awkward_dir, "rule_set_comparison")
    )
