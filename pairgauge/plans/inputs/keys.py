"""Pair key checks: duplicates, composite key collisions, and the exception list."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.confusion import error_class
from pairgauge.functions.rule import is_match, invert_status
from pairgauge.functions.values import null_as_false, is_confirmed_match, has_pair_keys
from pairgauge.operators.fingerprints import concat_as_text
from pairgauge.operators.joins import find_duplicate_key_rows
from pairgauge.operators.reshape import union_labelled
from pairgauge.operators.skew import find_hot_keys
from pairgauge.plans.pairs import (
    get_current_er,
    get_current_truth,
    read_audit_inputs,
    read_er_and_truth,
)
from pairgauge.schema import (
    ER_STATUS,
    COMPOSITE_KEY,
    KEYS,
    PAIR_COLUMNS,
    ROW_ID,
    TRUTH_STATUS,
)


def find_duplicates(
    er: DataFrame, truth: DataFrame, rule: MatchRule = STANDARD_RULE
) -> DataFrame:
    """Return keyed pairs with duplicate rows on a side, and flag whether those rows conflict.

    ``loads`` counts distinct row ids and ``versions`` distinct contents. Duplicates are aggregated
    in stages (load, version, pair), so no stage needs all rows of a pair in one partition.
    """
    key_cols = ["side", *KEYS]
    rows = (
        union_labelled("side", {"er": er, "truth": truth})
        .where(has_pair_keys())
        .select(
            *key_cols,
            ROW_ID,
            _content_hash().alias("content"),
            is_match(rule).alias("matched"),
            is_confirmed_match().alias("confirmed"),
        )
    )
    duplicates = find_duplicate_key_rows(rows, key_cols, find_hot_keys(rows, key_cols))
    loads = duplicates.groupBy(*rows.columns).agg(F.count("*").alias("rows"))
    return loads.groupBy(*key_cols).agg(
        F.sum("rows").alias("total_rows"),
        F.count("*").alias("loads"),
        F.count_distinct("content").alias("versions"),
        F.max(ROW_ID).alias("latest_row_id"),
        (F.min("matched") != F.max("matched")).alias("status_conflict"),
        null_as_false(F.min("confirmed") != F.max("confirmed")).alias(
            "verdict_conflict"
        ),
    )


def _content_hash() -> Column:
    """Hash the pair columns to 128 bits to reduce shuffle size; flag nulls, which hashes skip."""
    parts = [part for name in PAIR_COLUMNS for part in (F.isnull(name), name)]
    return F.array(*(F.xxhash64(F.lit(seed), *parts) for seed in range(2)))


def find_key_collisions(
    er: DataFrame, truth: DataFrame, separator: str = "-"
) -> DataFrame:
    """Return pairs from either side whose composite key collides with another pair's."""
    pairs = (
        union_labelled("side", {"er": er, "truth": truth})
        .groupBy(*KEYS)
        .agg(
            F.count_if(F.col("side") == "er").alias("er_rows"),
            F.count_if(F.col("side") == "truth").alias("truth_rows"),
        )
        .withColumn(COMPOSITE_KEY, concat_as_text(KEYS, separator))
    )
    # Colliding pairs differ only in where the key is split, so key length bounds the window size.
    pair_count = (
        F.count("*").over(Window.partitionBy(COMPOSITE_KEY)).alias("colliding_pairs")
    )
    counts = pairs.select(*KEYS, COMPOSITE_KEY, pair_count, "er_rows", "truth_rows")
    return counts.where(F.col("colliding_pairs") > 1)


def audit_exceptions(
    er: DataFrame,
    truth: DataFrame,
    exceptions: DataFrame,
    rule: MatchRule = STANDARD_RULE,
) -> DataFrame:
    """Report each listed pair's count, presence per side, and class with and without exceptions."""
    by_rule = get_current_truth(truth, None, rule).select(
        *KEYS, F.col(TRUTH_STATUS).alias("by_rule")
    )
    return (
        exceptions.groupBy(*KEYS)
        .agg(F.count("*").alias("times_listed"))
        .join(get_current_er(er, rule).select(*KEYS, ER_STATUS), list(KEYS), "left")
        .join(by_rule, list(KEYS), "left")
        .withColumn(TRUTH_STATUS, invert_status(F.col("by_rule")))
        .select(
            *KEYS,
            "times_listed",
            F.col(ER_STATUS).isNotNull().alias("in_er"),
            F.col("by_rule").isNotNull().alias("in_truth"),
            TRUTH_STATUS,
            error_class().alias("class_with"),
            error_class(truth_status="by_rule").alias("class_without"),
        )
    )


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pairs on each side and distinguish harmless duplicates from conflicts."""
    return find_duplicates(*read_er_and_truth(spark, data_dir))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct pairs that the record audit conflates because their composite keys collide."""
    return find_key_collisions(*read_er_and_truth(spark, data_dir))


def exception_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of each exception list entry, and which entries are stale or duplicated."""
    return audit_exceptions(*read_audit_inputs(spark, data_dir))
