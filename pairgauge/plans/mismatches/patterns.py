"""Summarize mismatches by category, by pattern, and by sets of columns that differ together."""

from math import prod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairgauge.functions.codes import NO_MISMATCH, mismatched_columns, mismatch_type
from pairgauge.functions.confusion import is_error
from pairgauge.functions.values import concat_names_where
from pairgauge.operators.itemsets import compute_subset_supports
from pairgauge.operators.ordered import with_running_totals, sort_into_slices
from pairgauge.plans.audit.reconcile import select_audit_columns
from pairgauge.plans.audit.validation import run_folder_audit
from pairgauge.plans.mismatches.cells import differs
from pairgauge.plans.pairs import (
    filter_common_pairs,
    pair_up,
    read_audit_inputs,
    read_er_and_truth,
)
from pairgauge.schema import (
    MISMATCH_CODE,
    ERROR_CLASS,
    KEYS,
    MATCH,
    PAIR_COLUMNS,
    SOURCE_KEY,
    TARGET_KEY,
    TEXT_VALUE_COLUMNS,
    VALIDATION_STATUS,
)


def summarize_result(audit_result: DataFrame) -> DataFrame:
    """Aggregate audit records by status, type and class, flagging contradictory status and type."""
    summary = audit_result.groupBy(VALIDATION_STATUS, "mismatch_type", ERROR_CLASS).agg(
        F.count("*").alias("records"),
        F.avg("mismatch_deviation").alias("mean_deviation"),
        F.max("mismatch_deviation").alias("max_deviation"),
    )
    # This unpartitioned window sees at most 70 rows (2 statuses x 7 types x 5 classes).
    share = F.col("records") / F.sum("records").over(Window.partitionBy())
    is_contradictory = (F.col(VALIDATION_STATUS) == MATCH) != (
        F.col("mismatch_type") == NO_MISMATCH
    )
    return summary.select(
        VALIDATION_STATUS,
        "mismatch_type",
        ERROR_CLASS,
        "records",
        share.alias("share"),
        "mean_deviation",
        "max_deviation",
        is_contradictory.alias("contradictory"),
    )


def rank_patterns(paired: DataFrame) -> DataFrame:
    """Rank pair audit codes that contain a mismatch (a zero) by frequency, each with an example."""
    code = F.col(MISMATCH_CODE)
    patterns = (
        select_audit_columns(filter_common_pairs(paired))
        .groupBy(MISMATCH_CODE)
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(is_error()).alias("errors"),
            F.min(F.struct(*KEYS)).alias("example"),
        )
        .where(code.contains("0"))
        .withColumns({"rarity": -F.col("pairs"), "patterns": F.lit(1)})
    )
    sort_keys = ["rarity", MISMATCH_CODE]
    ranked = with_running_totals(
        sort_into_slices(patterns, sort_keys), [], sort_keys, ["patterns", "pairs"]
    )
    cumulative_pairs = F.col("pairs_before") + F.col("pairs")
    return ranked.select(
        MISMATCH_CODE,
        mismatched_columns(code, PAIR_COLUMNS).alias("mismatches_columns"),
        mismatch_type(code, F.lit(None).cast("boolean"), PAIR_COLUMNS).alias(
            "mismatch_type"
        ),
        "pairs",
        "errors",
        (F.col("patterns_before") + 1).alias("pattern_rank"),
        (cumulative_pairs / F.col("pairs_total")).alias("cumulative_share"),
        F.col("example")[SOURCE_KEY].alias("example_source_key"),
        F.col("example")[TARGET_KEY].alias("example_target_key"),
    )


def find_frequent_itemsets(
    paired: DataFrame, inverse_min_support: int = 2000
) -> DataFrame:
    """Find sets of two or more text columns that frequently differ together.

    All columns of a set must differ in at least ``1 / inverse_min_support`` of the pairs.
    ``lift`` is the ratio of observed support to the support expected under independence.
    """
    supports = compute_subset_supports(
        filter_common_pairs(paired), [differs(name) for name in TEXT_VALUE_COLUMNS]
    )
    subset = F.col("subset")
    support = F.col("support")

    def get_support(mask: int) -> Column:
        # This unpartitioned window sees at most 131,072 rows, one per subset of the 17 columns.
        return F.max(F.when(subset == mask, support)).over(Window.partitionBy())

    bits = {name: 1 << position for position, name in enumerate(TEXT_VALUE_COLUMNS)}
    membership = {name: subset.bitwiseAND(bit) != 0 for name, bit in bits.items()}
    num_pairs = F.col("pairs")
    expected_rate = prod(
        F.when(is_member, F.col(name) / num_pairs).otherwise(1.0)
        for name, is_member in membership.items()
    )
    return (
        supports.withColumns(
            {name: get_support(bit) for name, bit in {"pairs": 0, **bits}.items()}
        )
        .where(
            (F.bit_count(subset) >= 2) & (support * inverse_min_support >= num_pairs)
        )
        .select(
            concat_names_where(membership).alias("column_set"),
            F.bit_count(subset).alias("set_size"),
            support,
            (support / num_pairs / expected_rate).alias("lift"),
        )
    )


def mismatch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the record audit by fingerprint status, mismatch type and error class."""
    return summarize_result(run_folder_audit(spark, data_dir).result)


def mismatch_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank column mismatch patterns by the number of affected pairs."""
    return rank_patterns(pair_up(*read_audit_inputs(spark, data_dir)))


def frequent_mismatch_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that often differ together, which suggests a shared root cause."""
    return find_frequent_itemsets(pair_up(*read_er_and_truth(spark, data_dir)))
