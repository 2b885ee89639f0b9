"""Group mismatched pairs by their likely root cause.

A fault produces a root symptom and downstream symptoms: a missing postal code, for example, lowers
two scores. Using co-occurrence counts, each pair is assigned the root symptom that maximizes the
conditional likelihood of its other symptoms. Text symptoms take precedence over score symptoms,
since scores are derived from text columns. Pairs with the same root are then segmented: a feed or
a range of consecutive weeks becomes a separate cause if it is strongly overrepresented relative to
all compared pairs. The number of causes therefore depends on the data, and pairs whose group would
be too small remain unexplained.

After one pass over the pairs, all steps operate on counts per symptom set, feed and week.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairgauge.functions.confusion import is_error
from pairgauge.functions.values import any_of, most_frequent, utc_week
from pairgauge.operators.joins import lookup
from pairgauge.operators.skew import find_hot_keys_from_counts
from pairgauge.plans.mismatches.cells import differs
from pairgauge.plans.mismatches.symptoms import symptoms
from pairgauge.plans.pairs import filter_common_pairs, pair_up, read_audit_inputs
from pairgauge.schema import (
    KEYS,
    SOURCE_KEY,
    TARGET_KEY,
    TEXT_VALUE_COLUMNS,
    VALUE_COLUMNS,
)
from pairgauge.sources.storage import materialize

# Cause ID for pairs that are not assigned to any group.
UNEXPLAINED = 0

# Minimum rate ratio (versus the rest) and z-score for a feed or week to be overrepresented.
_MIN_RATE_RATIO = 2.0
_MIN_STANDARD_ERRORS = 4.0

_PROFILE_COLUMNS = ("symptom_set", "feed", "week")
_CAUSE_COLUMNS = ("root_symptom", "scope", "first_week", "last_week")


@dataclass(frozen=True)
class RootCauses:
    """Mismatched pairs and their distinct profiles, with counts and a cause for each profile."""

    pairs: DataFrame
    profiles: DataFrame

    def groups(self) -> DataFrame:
        """Summarize each cause: root, size, error rate, common symptoms, feed, weeks and example."""
        return _summarize_causes(self.profiles)

    def members(self) -> DataFrame:
        """Return each mismatched pair with its ``cause_id``, root symptom and own symptoms."""
        causes = self.profiles.select(*_PROFILE_COLUMNS, "cause_id", "root_symptom")
        hot_keys = find_hot_keys_from_counts(self.profiles, _PROFILE_COLUMNS, "pairs")
        return lookup(self.pairs, causes, _PROFILE_COLUMNS, "inner", hot_keys).select(
            *KEYS,
            "cause_id",
            "root_symptom",
            F.array_join("symptom_set", ",").alias("symptoms"),
        )


def find_root_causes(paired: DataFrame, min_pairs: int = 5) -> RootCauses:
    """Group the pairs that differ in any column into causes of at least ``min_pairs`` pairs."""
    is_mismatch = any_of(map(differs, VALUE_COLUMNS))
    mismatch = F.struct(
        *KEYS, symptoms().alias("symptom_set"), is_error().alias("is_error")
    )
    compared_pairs = filter_common_pairs(paired).select(
        "feed",
        utc_week("scored_at").alias("week"),
        F.when(is_mismatch, mismatch).alias("mismatch"),
    )
    compared_pairs = materialize(compared_pairs, "compared").select(
        "feed", "week", "mismatch.*"
    )
    counts = compared_pairs.groupBy(*_PROFILE_COLUMNS).agg(
        F.count("*").alias("pairs"),
        F.count_if("is_error").alias("errors"),
        F.min(F.struct(*KEYS)).alias("example"),
    )
    counts = materialize(counts, "profiles")

    has_symptoms = F.col("symptom_set").isNotNull()
    profiles = counts.where(has_symptoms)
    with_roots = materialize(
        lookup(profiles, _find_root_symptoms(profiles, min_pairs), ["symptom_set"]),
        "roots",
    )
    causes = _assign_causes(with_roots, counts, min_pairs)
    with_causes = lookup(
        with_roots, causes, ["root_symptom", "feed", "week"]
    ).withColumns(
        {
            "root_symptom": F.when(
                F.col("cause_id").isNotNull(), F.col("root_symptom")
            ),
            "cause_id": F.coalesce("cause_id", F.lit(UNEXPLAINED)),
        }
    )
    return RootCauses(
        compared_pairs.where(has_symptoms), materialize(with_causes, "causes")
    )


def _find_root_symptoms(profiles: DataFrame, min_pairs: int) -> DataFrame:
    """Select each set's ``root_symptom`` from its symptoms seen in at least ``min_pairs`` pairs."""
    root = F.col("root")
    other = F.col("other")
    num_pairs = F.col("pairs")
    combinations = (
        profiles.groupBy("symptom_set")
        .agg(F.sum("pairs").alias("pairs"))
        .select("*", F.posexplode("symptom_set").alias("place", "root"))
        .withColumn("other", F.explode("symptom_set"))
    )
    # Safe to broadcast: at most one row per symptom pair, bounded by the columns and kinds.
    cooccurrences = (
        combinations.groupBy("root", "other")
        .agg(F.sum("pairs").alias("pairs"))
        .withColumns(
            {
                f"with_{role}": F.max(num_pairs).over(Window.partitionBy(role))
                for role in ("root", "other")
            }
        )
    )
    # One fault can affect several columns in the same way, so prefer its most frequent symptom.
    is_minor_form = (
        (F.substring_index(root, ":", -1) == F.substring_index(other, ":", -1))
        & (F.col("with_other") > F.col("with_root"))
        & (2 * num_pairs > F.col("with_other"))
    )
    ranking = F.struct(
        (~F.substring_index(root, ":", 1).isin(*TEXT_VALUE_COLUMNS)).alias("is_score"),
        F.bool_or(is_minor_form).alias("is_minor_form"),
        F.round(F.sum(F.log(F.col("with_root") / num_pairs)), 9).alias("surprise"),
        "place",
        "root",
    )
    return (
        combinations.drop("pairs")
        .join(
            F.broadcast(cooccurrences.where(F.col("with_root") >= min_pairs)),
            ["root", "other"],
        )
        .groupBy("symptom_set", "place", "root")
        .agg(ranking.alias("ranking"))
        .groupBy("symptom_set")
        .agg(F.min("ranking")["root"].alias("root_symptom"))
    )


def _assign_causes(
    profiles: DataFrame, baseline_counts: DataFrame, min_pairs: int
) -> DataFrame:
    """Assign a cause to each qualifying (root symptom, feed, week); the largest cause has ID 1.

    A null ``scope`` means any feed. Otherwise it wraps the feed in a struct, as a feed can be null.
    """
    segments = profiles.where(F.col("root_symptom").isNotNull()).groupBy(
        "root_symptom", "feed", "week"
    )
    segments = segments.agg(F.sum("pairs").alias("pairs"))
    segments = _flag_overrepresented(segments, baseline_counts, [], "feed", min_pairs)
    segments = segments.withColumn(
        "scope", F.when(F.col("stands_out"), F.struct("feed"))
    )
    segments = materialize(segments.drop("stands_out"), "cells")
    baseline_by_scope = baseline_counts.withColumn(
        "scope", F.explode(F.array(F.struct("feed"), F.lit(None)))
    )
    segments = _flag_overrepresented(
        segments, baseline_by_scope, ["scope"], "week", min_pairs
    )

    # Gaps and islands: week minus rank is constant within a run of consecutive weeks.
    peak_week = F.when(F.col("stands_out"), F.col("week"))
    rank = F.dense_rank().over(
        Window.partitionBy("root_symptom", "scope").orderBy(peak_week)
    )
    cause_window = Window.partitionBy("root_symptom", "scope", "run")
    candidate_cause = F.struct(
        F.sum("pairs").over(cause_window).alias("pairs"),
        "scope",
        F.min(peak_week).over(cause_window).alias("first_week"),
        F.max(peak_week).over(cause_window).alias("last_week"),
    )
    # Merge undersized groups into the largest cause with the same root symptom.
    meets_min_size = F.col("cause.pairs") >= min_pairs
    largest_cause = F.max("cause").over(Window.partitionBy("root_symptom"))
    return (
        segments.withColumn("run", F.date_sub(peak_week, 7 * rank))
        .withColumn("cause", candidate_cause)
        .withColumn(
            "cause", F.when(meets_min_size, F.col("cause")).otherwise(largest_cause)
        )
        .where(meets_min_size)
        .select("root_symptom", "feed", "week", "cause.*")
        .withColumn(
            "cause_id",
            F.dense_rank().over(Window.orderBy(F.desc("pairs"), *_CAUSE_COLUMNS)),
        )
        .drop("pairs")
    )


def _flag_overrepresented(
    segments: DataFrame,
    baseline_counts: DataFrame,
    partition_keys: list[str],
    dimension: str,
    min_pairs: int,
) -> DataFrame:
    """Add a ``stands_out`` flag for ``dimension`` values where the root is overrepresented."""

    def count_with_totals(
        df: DataFrame, group_keys: list[str], count_column: str, total_column: str
    ) -> DataFrame:
        counts = df.groupBy(*group_keys, dimension).agg(
            F.sum("pairs").alias(count_column)
        )
        return counts.withColumn(
            total_column, F.sum(count_column).over(Window.partitionBy(*group_keys))
        )

    group_keys = ["root_symptom", *partition_keys]
    observed = F.col("here")
    total = F.col("total")
    expected_share = F.col("seen") / F.col("all_seen")
    standard_error = F.sqrt(total * expected_share * (1 - expected_share))
    is_overrepresented = (
        (observed >= min_pairs)
        & (
            observed * (1 - expected_share)
            >= _MIN_RATE_RATIO * (total - observed) * expected_share
        )
        & (observed - total * expected_share > _MIN_STANDARD_ERRORS * standard_error)
    )
    with_baseline = lookup(
        count_with_totals(segments, group_keys, "here", "total"),
        count_with_totals(baseline_counts, partition_keys, "seen", "all_seen"),
        [*partition_keys, dimension],
    )
    flags = with_baseline.select(
        *group_keys, dimension, is_overrepresented.alias("stands_out")
    )
    return lookup(segments, flags, [*group_keys, dimension])


def _summarize_causes(profiles: DataFrame) -> DataFrame:
    """Summarize each cause, listing the symptoms present in at least half of its pairs.

    Feed and week lift are relative to all mismatched pairs.
    """
    num_pairs = F.sum("pairs").alias("pairs")
    summary = (
        profiles.groupBy("cause_id", *_CAUSE_COLUMNS)
        .agg(
            num_pairs,
            F.sum("errors").alias("errors"),
            most_frequent("example", "pairs").alias("one"),
        )
        .withColumn("share", F.col("pairs") / F.sum("pairs").over(Window.partitionBy()))
    )
    symptom_counts = (
        profiles.withColumn("symptom", F.explode("symptom_set"))
        .groupBy("cause_id", "symptom")
        .agg((-F.sum("pairs")).alias("rarity"))
        .groupBy("cause_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("rarity", "symptom"))).alias("counted")
        )
    )
    dimension_stats: list[Column] = []
    for dimension in ("feed", "week"):
        top_values = (
            profiles.groupBy("cause_id", dimension)
            .agg(num_pairs)
            .withColumn("overall", F.sum("pairs").over(Window.partitionBy(dimension)))
            .withColumn("counted", F.struct(dimension, "pairs", "overall"))
            .groupBy("cause_id")
            .agg(most_frequent("counted", "pairs").alias(dimension))
        )
        summary = summary.join(top_values, "cause_id")
        top = F.col(dimension)
        dimension_stats += [
            top[dimension].alias(f"main_{dimension}"),
            (top["pairs"] / F.col("pairs")).alias(f"{dimension}_share"),
            (top["pairs"] / top["overall"] / F.col("share")).alias(f"{dimension}_lift"),
        ]

    common_symptoms = F.filter(
        "counted", lambda entry: -2 * entry["rarity"] >= F.col("pairs")
    )
    is_explained = F.col("cause_id") != UNEXPLAINED
    return summary.join(symptom_counts, "cause_id").select(
        "cause_id",
        "root_symptom",
        F.when(is_explained, F.array_join(common_symptoms["symptom"], ",")).alias(
            "symptoms"
        ),
        "pairs",
        "share",
        "errors",
        (F.col("errors") / F.col("pairs")).alias("error_rate"),
        F.col("scope").isNotNull().alias("tied_to_feed"),
        "first_week",
        "last_week",
        *dimension_stats,
        F.col("one")[SOURCE_KEY].alias("example_source_key"),
        F.col("one")[TARGET_KEY].alias("example_target_key"),
    )


def mismatch_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the likely root causes of mismatched pairs, one row per cause."""
    return find_root_causes(pair_up(*read_audit_inputs(spark, data_dir))).groups()


def root_cause_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each mismatched pair with its likely root cause, for routing to the owning team."""
    return find_root_causes(pair_up(*read_audit_inputs(spark, data_dir))).members()
