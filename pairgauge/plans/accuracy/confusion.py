"""Confusion matrix metrics: overall, by segment, over time, and with confidence intervals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairgauge.functions.confusion import (
    COUNT_COLUMNS,
    class_counts,
    classification_metrics,
)
from pairgauge.functions.values import utc_day
from pairgauge.operators.reshape import unpivot_cells, with_rollup_totals
from pairgauge.operators.sides import ER
from pairgauge.plans.pairs import filter_common_pairs, pair_up, read_audit_inputs
from pairgauge.schema import ER_STATUS, MATCHED, SOURCE_KEY, TRUTH_STATUS

_Z_95 = 1.96


def summarize_accuracy(paired: DataFrame) -> DataFrame:
    """Return one row of confusion counts and metrics from a full outer ``pair_up``.

    ``overall_recall`` also counts true matches that the matcher never proposed as false negatives.
    """
    er_status = F.col(ER_STATUS)
    truth_status = F.col(TRUTH_STATUS)
    counts = paired.agg(
        *class_counts(),
        F.count_if(truth_status.isNull() & (er_status == MATCHED)).alias(
            "extra_matched"
        ),
        F.count_if(er_status.isNull() & (truth_status == MATCHED)).alias(
            "missing_matched"
        ),
    )
    # Cast to double because products of the counts can overflow 64-bit integers.
    tp, fp, fn, tn = (F.col(name).cast("double") for name in COUNT_COLUMNS)
    marginal_product = (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)
    return counts.withColumns(
        {
            **classification_metrics(),
            "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
            "overall_recall": F.try_divide(tp, tp + fn + F.col("missing_matched")),
            "mcc": F.try_divide(tp * tn - fp * fn, F.sqrt(marginal_product)),
        }
    )


def by_segment(paired: DataFrame) -> DataFrame:
    """Compute counts and metrics by feed and state, feed, state and overall, tagged in ``level``."""
    state = F.nullif(F.lower(ER("source_state")), F.lit(""))
    segments = (
        filter_common_pairs(paired)
        .groupBy("feed", state.alias("state"))
        .agg(*class_counts())
    )
    return with_rollup_totals(segments, ["feed", "state"]).withColumns(
        classification_metrics()
    )


def by_day(paired: DataFrame) -> DataFrame:
    """Compute counts and metrics per feed and UTC scoring date, plus trailing 7-day metrics."""
    daily_counts = (
        filter_common_pairs(paired)
        .where(F.col("scored_at").isNotNull())
        .groupBy("feed", utc_day("scored_at").alias("day"))
        .agg(*class_counts())
    )
    week_window = (
        Window.partitionBy("feed").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    week_counts = {
        f"week_{name}": F.sum(name).over(week_window) for name in COUNT_COLUMNS
    }
    week_metrics = classification_metrics("week_")
    metrics = {
        **classification_metrics(),
        "week_pairs": sum(map(F.col, week_counts)),
        "week_precision": week_metrics["precision"],
        "week_recall": week_metrics["recall"],
    }
    return daily_counts.withColumns(week_counts).withColumns(metrics).drop(*week_counts)


def compute_confidence_intervals(paired: DataFrame) -> DataFrame:
    """Compute 95% confidence intervals for precision, recall and F1, clustered by source.

    Each metric is a ratio of two sums over sources, so the delta method gives its variance.
    This takes a single pass, whereas bootstrapping over sources would take hundreds.
    """
    source_counts = filter_common_pairs(paired).groupBy(SOURCE_KEY).agg(*class_counts())
    tp, fp, fn = (F.col(name).cast("double") for name in ("tp", "fp", "fn"))
    fractions = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    metrics = {}
    for name, (numer, denom) in fractions.items():
        ratio = F.try_divide(F.sum(numer), F.sum(denom))
        sum_sq = (
            F.sum(numer**2)
            - 2 * ratio * F.sum(numer * denom)
            + ratio**2 * F.sum(denom**2)
        )
        std_error = F.try_divide(F.sqrt(F.greatest(sum_sq, F.lit(0.0))), F.sum(denom))
        metrics[name] = {"estimate": ratio, "margin": _Z_95 * std_error}

    estimate = F.col("estimate")
    margin = F.col("margin")
    return source_counts.select(unpivot_cells("metric", metrics)).select(
        "metric",
        estimate,
        F.when(margin > estimate, 0.0).otherwise(estimate - margin).alias("lower"),
        F.when(estimate + margin > 1, 1.0).otherwise(estimate + margin).alias("upper"),
    )


def accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matcher's overall confusion matrix and accuracy metrics."""
    return summarize_accuracy(pair_up(*read_audit_inputs(spark, data_dir), how="full"))


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the confusion matrix by feed and state to show where the matcher underperforms."""
    return by_segment(pair_up(*read_audit_inputs(spark, data_dir)))


def accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feed's daily precision and recall to identify when a regression began."""
    return by_day(pair_up(*read_audit_inputs(spark, data_dir)))


def accuracy_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 95% confidence intervals for precision, recall and F1."""
    return compute_confidence_intervals(pair_up(*read_audit_inputs(spark, data_dir)))
