"""Compare a new matcher version with the current one: changed decisions, release gate and drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.confusion import (
    class_counts,
    error_class,
    is_error,
    classification_metrics,
)
from pairgauge.functions.values import is_finite
from pairgauge.operators.ordered import with_running_totals, sort_into_slices
from pairgauge.operators.reshape import union_labelled, with_rollup_totals
from pairgauge.operators.sides import ComparisonSide
from pairgauge.plans.pairs import (
    get_current_er,
    get_latest_pair_rows,
    get_current_truth,
)
from pairgauge.schema import (
    ER_STATUS,
    ER_TABLE,
    EXCEPTION_TABLE,
    KEYS,
    RERUN_TABLE,
    SCORES,
    TRUTH_STATUS,
    TRUTH_TABLE,
)
from pairgauge.sources.tables import read_tables

# The 95th percentile of the chi-squared distribution with one degree of freedom.
MCNEMAR_CRITICAL_VALUE = 3.841

_BEFORE = ComparisonSide("_before")
_AFTER = ComparisonSide("_after")


def align_versions(
    before: DataFrame,
    after: DataFrame,
    truth: DataFrame,
    exceptions: DataFrame | None = None,
    rule: MatchRule = STANDARD_RULE,
    how: str = "full",
) -> DataFrame:
    """Return each version's feed, status, score and error class per pair, using the same truth."""
    labels = (
        get_current_truth(truth, exceptions, rule)
        .select(*KEYS, TRUTH_STATUS)
        .hint("merge")
    )

    def select_decisions(er: DataFrame, side: ComparisonSide) -> DataFrame:
        return get_current_er(er, rule).select(
            *KEYS,
            F.col("feed").alias(side.name("feed")),
            F.col(ER_STATUS).alias(side.name("status")),
            F.col("er_score").alias(side.name("score")),
        )

    joined = select_decisions(before, _BEFORE).join(
        select_decisions(after, _AFTER).hint("merge"), list(KEYS), how
    )
    classes = {
        side.name("class"): error_class(side.name("status"))
        for side in (_BEFORE, _AFTER)
    }
    return joined.join(labels, list(KEYS), "left").withColumns(classes)


def find_changed_decisions(aligned: DataFrame) -> DataFrame:
    """Return pairs whose status differs between versions, with the ``effect`` of each change."""
    effect = (
        F.when(_BEFORE("status").isNull(), "added")
        .when(_AFTER("status").isNull(), "dropped")
        .when(_AFTER("class").isNull(), "unjudged")
        .when(is_error(_AFTER.name("class")), "broken")
        .otherwise("fixed")
    )
    version_columns = (
        side(name)
        for name in ("status", "class", "score")
        for side in (_BEFORE, _AFTER)
    )
    changed = aligned.where(~_BEFORE("status").eqNullSafe(_AFTER("status")))
    return changed.select(*KEYS, *version_columns, effect.alias("effect"))


def evaluate_release(aligned: DataFrame) -> DataFrame:
    """Run McNemar's test per feed and overall, on pairs in both versions and the ground truth."""
    is_error_before = is_error(_BEFORE.name("class"))
    is_error_after = is_error(_AFTER.name("class"))
    feed_counts = (
        aligned.where(_BEFORE("class").isNotNull() & _AFTER("class").isNotNull())
        .groupBy(*_BEFORE.plain("feed"))
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(is_error_before & ~is_error_after).alias("fixed"),
            F.count_if(~is_error_before & is_error_after).alias("broken"),
            *class_counts(_BEFORE.name("class"), "before_"),
            *class_counts(_AFTER.name("class"), "after_"),
        )
    )
    fixed, broken = F.col("fixed"), F.col("broken")
    statistic = F.coalesce(
        F.try_divide((fixed - broken) ** 2, fixed + broken), F.lit(0.0)
    )
    return with_rollup_totals(feed_counts, ["feed"]).select(
        "level",
        "feed",
        "pairs",
        fixed,
        broken,
        classification_metrics("before_")["f1"].alias("f1_before"),
        classification_metrics("after_")["f1"].alias("f1_after"),
        statistic.alias("statistic"),
        ((broken <= fixed) | (statistic <= MCNEMAR_CRITICAL_VALUE)).alias("passed"),
    )


def release_passes(gate_results: DataFrame) -> bool:
    """Return whether the version passed overall and on every feed, for use by a scheduler."""
    return gate_results.where(~F.col("passed")).isEmpty()


def measure_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute both versions' means and the exact Kolmogorov-Smirnov distance per feed and score."""
    runs = union_labelled(
        "run", {"old": get_latest_pair_rows(before), "new": get_latest_pair_rows(after)}
    )
    value = F.col("value")
    # Group non-finite scores under null with a zero count, so their feed stays in the output.
    counts = (
        runs.unpivot(["run", "feed"], list(SCORES), "score_name", "value")
        .withColumn("value", F.when(is_finite(value), value))
        .groupBy("feed", "score_name", "value")
        .agg(
            *(
                F.count(F.when(F.col("run") == run, value)).alias(run)
                for run in ("old", "new")
            )
        )
    )

    def weighted_mean(run: str) -> Column:
        return F.try_divide(F.sum(value * F.col(run)), F.sum(run))

    def empirical_cdf(run: str) -> Column:
        return F.try_divide(F.col(f"{run}_before") + F.col(run), F.col(f"{run}_total"))

    group_keys = ["feed", "score_name"]
    sorted_counts = sort_into_slices(counts, [*group_keys, "value"])
    return (
        with_running_totals(sorted_counts, group_keys, ["value"], ["old", "new"])
        .groupBy(*group_keys)
        .agg(
            F.sum("old").alias("n_before"),
            F.sum("new").alias("n_after"),
            weighted_mean("old").alias("mean_before"),
            weighted_mean("new").alias("mean_after"),
            F.max(F.abs(empirical_cdf("old") - empirical_cdf("new"))).alias("ks"),
        )
    )


def _read_versions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, ER_TABLE, RERUN_TABLE, TRUTH_TABLE, EXCEPTION_TABLE
    )


def rerun_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs that the new matcher version fixes, breaks, adds or drops."""
    return find_changed_decisions(align_versions(*_read_versions(spark, data_dir)))


def release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the new version is significantly worse, overall and per feed."""
    return evaluate_release(
        align_versions(*_read_versions(spark, data_dir), how="inner")
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each score's distribution drift between versions. No ground truth is required."""
    return measure_drift(*read_tables(spark, data_dir, ER_TABLE, RERUN_TABLE))
