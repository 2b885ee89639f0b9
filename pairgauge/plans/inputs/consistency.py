"""Internal consistency checks for the matcher's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.rule import combine_rule_tests, is_match, rule_tests
from pairgauge.functions.values import is_finite, most_frequent
from pairgauge.operators.joins import find_duplicate_key_rows
from pairgauge.operators.ordered import with_running_totals, slice_hot_groups
from pairgauge.operators.reshape import unpivot_cells
from pairgauge.operators.skew import find_hot_keys
from pairgauge.plans.pairs import get_latest_pair_rows
from pairgauge.schema import (
    COMPONENT_SCORES,
    ER_TABLE,
    KEYS,
    SOURCE_KEY,
    SOURCE_VALUE_COLUMNS,
    TARGET_KEY,
    TARGET_VALUE_COLUMNS,
)
from pairgauge.sources.tables import read_table

# Maximum accumulated rounding error of nine scores, each rounded to three decimals.
SUM_TOLERANCE = 0.0045

_COLUMNS_BY_ROLE = {
    "source": (SOURCE_KEY, SOURCE_VALUE_COLUMNS),
    "target": (TARGET_KEY, TARGET_VALUE_COLUMNS),
}


def find_wrong_ranks(er: DataFrame, rule: MatchRule = STANDARD_RULE) -> DataFrame:
    """Return pairs whose reported rank differs from their rank by finite score within the source.

    The number of higher-scoring candidates is the number of preceding rows minus preceding ties.
    Both are running counts over slices, so a skewed source is spread across partitions.
    """
    matches_if_first = combine_rule_tests(rule_tests(rule) | {"er_rank": F.lit(True)})
    candidates = (
        get_latest_pair_rows(er.withColumn("matches_if_first", matches_if_first))
        .where(is_finite(F.col("er_score")))
        .select(*KEYS, "er_score", "er_rank", "matches_if_first")
        .withColumn("negated_score", -F.col("er_score"))
    )
    group_cols = [SOURCE_KEY]
    order_cols = ["negated_score", TARGET_KEY]
    sliced = slice_hot_groups(
        candidates, group_cols, order_cols, find_hot_keys(er, group_cols)
    )
    counts = sliced.withColumns({"candidates": F.lit(1), "ties": F.lit(1)})
    counts = with_running_totals(counts, group_cols, order_cols, ["candidates"])
    counts = with_running_totals(
        counts, [SOURCE_KEY, "negated_score"], [TARGET_KEY], ["ties"]
    )

    rank = F.col("er_rank")
    expected_rank = F.col("candidates_before") - F.col("ties_before") + 1
    status_changes = F.col("matches_if_first") & (
        rank.eqNullSafe(1) != (expected_rank == 1)
    )
    return counts.where(~rank.eqNullSafe(expected_rank)).select(
        *KEYS,
        "er_score",
        "er_rank",
        expected_rank.try_cast("int").alias("expected_rank"),
        F.col("candidates_total").alias("candidates"),
        status_changes.alias("status_changes"),
    )


def find_record_conflicts(er: DataFrame) -> DataFrame:
    """Return the columns in which a record has conflicting values across pairs.

    Identical versions of a record are aggregated first. Most records have a single version, so
    only the remaining ones are exploded into one row per column.
    """
    records = {
        role: {"record_key": F.col(key), "values": F.array(*value_cols)}
        for role, (key, value_cols) in _COLUMNS_BY_ROLE.items()
    }
    column_names = F.when(
        F.col("role") == "source", F.lit(list(SOURCE_VALUE_COLUMNS))
    ).otherwise(F.lit(list(TARGET_VALUE_COLUMNS)))
    key_cols = ["role", "record_key"]
    versions = (
        get_latest_pair_rows(er)
        .select(unpivot_cells("role", records))
        .groupBy(*key_cols, "values")
        .agg(F.count("*").alias("uses"))
    )
    keys = er.select(
        *(F.col(key).alias(role) for role, (key, _) in _COLUMNS_BY_ROLE.items())
    )
    hot_keys = find_hot_keys(
        keys.unpivot([], list(_COLUMNS_BY_ROLE), *key_cols), key_cols
    )
    return (
        find_duplicate_key_rows(versions, key_cols, hot_keys)
        .select(*key_cols, "uses", F.posexplode("values").alias("position", "value"))
        .where(F.col("value").isNotNull())
        .groupBy(*key_cols, "position", "value")
        .agg(F.sum("uses").alias("uses"))
        .groupBy(*key_cols, column_names[F.col("position")].alias("column_name"))
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum("uses").alias("pairs"),
            most_frequent("value", "uses").alias("top_value"),
            F.max("uses").alias("top_pairs"),
        )
        .where(F.col("distinct_values") > 1)
    )


def find_inconsistent_scores(
    er: DataFrame, rule: MatchRule = STANDARD_RULE, tolerance: float = SUM_TOLERANCE
) -> DataFrame:
    """Return pairs whose overall score differs from the component sum, with a ``fault`` reason.

    Null components count as zero. A score on a percent scale passes every threshold, so
    ``status_changes`` flags whether using the sum would change the match decision.
    """
    score = F.col("er_score")
    total = F.col("component_sum")
    fault = (
        F.when(~(is_finite(score) & is_finite(total)), "not_finite")
        .when(F.abs(score - total) <= tolerance, None)
        .when(F.abs(score / 100 - total) <= tolerance, "percent_scale")
        .when(score > total, "above_sum")
        .otherwise("below_sum")
    )
    matches_on_sum = is_match(
        rule, lambda name: total if name == "er_score" else F.col(name)
    )
    checked = er.withColumn(
        "component_sum", sum(map(F.zeroifnull, COMPONENT_SCORES))
    ).withColumns({"fault": fault, "status_changes": is_match(rule) != matches_on_sum})
    invalid = get_latest_pair_rows(checked).where(F.col("fault").isNotNull())
    return invalid.select(
        *KEYS, "feed", "er_score", "component_sum", "fault", "status_changes"
    )


def rank_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs whose rank contradicts their score, since the match rule relies on rank 1."""
    return find_wrong_ranks(read_table(spark, data_dir, ER_TABLE))


def record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with conflicting attribute values in the matcher's output."""
    return find_record_conflicts(read_table(spark, data_dir, ER_TABLE))


def score_sum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overall scores that differ from the sum of their components, such as percentages."""
    return find_inconsistent_scores(read_table(spark, data_dir, ER_TABLE))
