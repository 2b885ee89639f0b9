"""Ranking metrics: how well the matcher's scores and ranks put true matches above non-matches.

The curves are exact. Pairs are counted per distinct score, and running totals are computed over
sorted slices, because continuous scores can have as many distinct values as there are pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.functions.confusion import classification_metrics
from pairgauge.functions.values import is_confirmed_match, is_finite
from pairgauge.operators.ordered import with_running_totals, sort_into_slices
from pairgauge.operators.reshape import unpivot_cells, add_missing_labels
from pairgauge.operators.sides import ER
from pairgauge.plans.pairs import (
    filter_common_pairs,
    pair_up,
    read_audit_inputs,
    read_er_and_truth,
)
from pairgauge.schema import MATCHED, SCORES, SOURCE_KEY, TRUTH_STATUS

RANK_CUTOFFS = (1, 2, 3, 5, 10)


def compute_threshold_curve(paired: DataFrame) -> DataFrame:
    """Compute the confusion matrix using each distinct finite score as the sole threshold."""
    scored = filter_common_pairs(paired).select(
        ER("er_score").alias("value"),
        (F.col(TRUTH_STATUS) == MATCHED).alias("positive"),
    )
    counts = _cumulative_counts(scored, []).select(
        F.col("value").alias("cutoff"),
        (F.col("positives_total") - F.col("positives_before")).alias("tp"),
        (F.col("negatives_total") - F.col("negatives_before")).alias("fp"),
        F.col("positives_before").alias("fn"),
        F.col("negatives_before").alias("tn"),
    )
    false_positive_rate = F.try_divide("fp", F.col("fp") + F.col("tn"))
    return counts.withColumns(
        {**classification_metrics(), "false_positive_rate": false_positive_rate}
    )


def compute_auc_metrics(paired: DataFrame) -> DataFrame:
    """Compute ROC AUC and average precision for each score against human review labels."""
    scored = (
        filter_common_pairs(paired)
        .select(*ER.plain(*SCORES), is_confirmed_match().alias("positive"))
        .where(F.col("positive").isNotNull())
        .unpivot("positive", list(SCORES), "score_name", "value")
    )
    positives = F.col("positives")
    negatives_below = F.col("negatives_before")
    tp = F.col("positives_total") - F.col("positives_before")
    fp = F.col("negatives_total") - negatives_below
    totals = (
        _cumulative_counts(scored, ["score_name"])
        .groupBy("score_name")
        .agg(
            F.sum("positives").alias("matches"),
            F.sum("negatives").alias("non_matches"),
            F.sum(positives * (negatives_below + F.col("negatives") / 2)).alias("wins"),
            F.sum(positives * (tp / (tp + fp))).alias("precisions"),
        )
    )
    matches = F.col("matches")
    non_matches = F.col("non_matches")
    has_both_classes = (matches > 0) & (non_matches > 0)
    return add_missing_labels(
        totals, "score_name", SCORES, ["matches", "non_matches"]
    ).select(
        "score_name",
        matches,
        non_matches,
        F.when(
            has_both_classes, F.col("wins") / (matches.cast("double") * non_matches)
        ).alias("auc"),
        F.when(has_both_classes, F.col("precisions") / matches).alias(
            "average_precision"
        ),
    )


def _cumulative_counts(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count positives and negatives at each finite ``value``, below it, and in the whole group."""
    counts = (
        scored.where(is_finite(F.col("value")))
        .groupBy(*group_cols, "value")
        .agg(
            F.count_if("positive").alias("positives"),
            F.count_if(~F.col("positive")).alias("negatives"),
        )
    )
    sliced = sort_into_slices(counts, [*group_cols, "value"])
    return with_running_totals(
        sliced, group_cols, ["value"], ["positives", "negatives"]
    )


def recall_by_rank(
    paired: DataFrame, cutoffs: Sequence[int] = RANK_CUTOFFS
) -> DataFrame:
    """Compute recall and mean reciprocal rank at each k, over sources with a confirmed match.

    ``paired`` must include the ground truth pairs that are missing from the matcher's output.
    """
    rank = ER("er_rank")
    best_rank = F.col("best_rank")
    source_ranks = (
        paired.where(is_confirmed_match())
        .groupBy(SOURCE_KEY)
        .agg(F.min(F.when(rank >= 1, rank)).alias("best_rank"))
    )
    metrics = {
        k: {
            "sources": F.count("*"),
            "unranked": F.count_if(best_rank.isNull()),
            "hits": F.count_if(best_rank <= k),
            "recall": F.try_divide(F.count_if(best_rank <= k), F.count("*")),
            "mrr": F.avg(F.when(best_rank <= k, 1 / best_rank).otherwise(0.0)),
        }
        for k in cutoffs
    }
    return source_ranks.select(unpivot_cells("k", metrics))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and false positive rate at every possible score threshold."""
    return compute_threshold_curve(pair_up(*read_audit_inputs(spark, data_dir)))


def score_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each of the nine scores separates confirmed matches from rejected ones."""
    return compute_auc_metrics(pair_up(*read_er_and_truth(spark, data_dir)))


def recall_at_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a confirmed match is among the top k candidates for its source."""
    return recall_by_rank(pair_up(*read_er_and_truth(spark, data_dir), how="right"))
