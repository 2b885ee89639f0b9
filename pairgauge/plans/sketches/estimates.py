"""Single-pass estimates. Each task emits fixed-size sketches, so no input rows are shuffled.

Sketches are merged in two stages, first within salt buckets derived from the partition id. Even
with a million input splits, no task has to merge more than about a thousand sketches.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.rule import match_status
from pairgauge.functions.values import is_finite, has_pair_keys
from pairgauge.operators.reshape import unpivot_cells, union_labelled
from pairgauge.plans.pairs import read_er_and_truth
from pairgauge.schema import ENTITY_ID, ER_STATUS, ER_TABLE, KEYS, SCORES
from pairgauge.sources.tables import read_table

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

_IDENTIFIERS = (*KEYS, ENTITY_ID)
_NUM_SALT_BUCKETS = 1024
# A theta sketch of 2**17 entries is exact up to that many distinct values, and has a standard
# error of 0.28% above that.
_LOG_SKETCH_ENTRIES = 17
# At this size, a KLL sketch's rank error is below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# A frequent-items sketch's error is at most 3.5 / counters of the row count. This many counters
# per potential heavy hitter keep the error below a quarter of the reporting threshold.
_COUNTERS_PER_HEAVY_HITTER = 15


def estimate_overlap(er: DataFrame, truth: DataFrame) -> DataFrame:
    """Estimate distinct pairs, records and entities per side, and their union and intersection."""
    hashes = {"pair": F.xxhash64(*KEYS)} | {
        name: F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in _IDENTIFIERS
    }
    sides = {"er": er, "truth": truth}
    sketches = (
        F.theta_sketch_agg(key_hash, _LOG_SKETCH_ENTRIES).alias(item)
        for item, key_hash in hashes.items()
    )
    merged_sketches = {
        item: {
            side: F.theta_union_agg(
                F.when(F.col("side") == side, F.col(item)), _LOG_SKETCH_ENTRIES
            )
            for side in sides
        }
        for item in hashes
    }
    partial_sketches = _group_by_salt(
        union_labelled("side", sides).where(has_pair_keys()), "side"
    ).agg(*sketches)
    return partial_sketches.select(unpivot_cells("item", merged_sketches)).select(
        "item",
        F.theta_sketch_estimate("er").alias("er_distinct"),
        F.theta_sketch_estimate("truth").alias("truth_distinct"),
        F.theta_sketch_estimate(F.theta_union(*sides, _LOG_SKETCH_ENTRIES)).alias(
            "union_distinct"
        ),
        F.theta_sketch_estimate(F.theta_intersection(*sides)).alias("shared_distinct"),
    )


def estimate_quantiles(
    er: DataFrame,
    percentiles: Sequence[int] = PERCENTS,
    rule: MatchRule = STANDARD_RULE,
) -> DataFrame:
    """Estimate percentiles of each score's finite values, grouped by match status."""
    finite_scores = {
        name: F.when(is_finite(F.col(name)), F.col(name)) for name in SCORES
    }
    sketches = (
        F.kll_sketch_agg_double(score, _QUANTILE_SKETCH_SIZE).alias(name)
        for name, score in finite_scores.items()
    )
    quantiles = {
        percentile: {
            "n": F.col("n"),
            "estimate": F.kll_sketch_get_quantile_double(
                "sketch", F.lit(percentile / 100)
            ),
        }
        for percentile in percentiles
    }
    return (
        _group_by_salt(er.withColumn(ER_STATUS, match_status(rule)), ER_STATUS)
        .agg(*sketches)
        .unpivot(ER_STATUS, list(SCORES), "score_name", "sketch")
        .groupBy(ER_STATUS, "score_name")
        .agg(F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("n", F.kll_sketch_get_n_double("sketch"))
        .where(F.col("n") > 0)
        .select(ER_STATUS, "score_name", unpivot_cells("percent", quantiles))
    )


def estimate_hot_values(
    rows: DataFrame, columns: Sequence[str] = _IDENTIFIERS, share: float = 0.0015
) -> DataFrame:
    """Find string column values estimated to occur in at least ``share`` of the rows."""
    top_k = ceil(1 / share) + 1
    num_counters = F.lit(top_k * _COUNTERS_PER_HEAVY_HITTER)
    sketches = (
        F.call_function("approx_top_k_accumulate", F.col(name), num_counters).alias(
            name
        )
        for name in columns
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    is_hot = F.col("estimated_rows") >= share * F.col("total_rows")
    return (
        _group_by_salt(rows)
        .agg(*sketches, F.count("*").alias("rows"))
        .unpivot("rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k)).alias(
                "frequent"
            ),
            F.sum("rows").alias("total_rows"),
        )
        .select(
            "column_name",
            F.inline("frequent").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .where(F.col("key_value").isNotNull() & is_hot)
    )


def _group_by_salt(rows: DataFrame, *columns: str) -> GroupedData:
    return rows.withColumn("lane", F.spark_partition_id() % _NUM_SALT_BUCKETS).groupBy(
        "lane", *columns
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pairs, records and entities each side has and how many they share."""
    return estimate_overlap(*read_er_and_truth(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each score's distribution by status, to see how close it is to the thresholds."""
    return estimate_quantiles(read_table(spark, data_dir, ER_TABLE))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every record and entity key in over 0.2% of a side's rows, and none under 0.1%."""
    er_hot_keys, truth_hot_keys = map(
        estimate_hot_values, read_er_and_truth(spark, data_dir)
    )
    return union_labelled("side", {"er": er_hot_keys, "truth": truth_hot_keys})
