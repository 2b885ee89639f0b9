"""Confusion matrix classes, counts and derived classification metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairgauge.schema import ER_STATUS, ERROR_CLASS, MATCHED, TRUTH_STATUS

COUNT_COLUMNS = ("tp", "fp", "fn", "tn")


def classify(predicted: Column, actual: Column) -> Column:
    """Classify a prediction as 'TP', 'FP', 'FN' or 'TN'; null if either input is null."""
    correct_class = F.when(predicted, "TP").otherwise("TN")
    incorrect_class = F.when(predicted, "FP").otherwise("FN")
    return F.when(predicted == actual, correct_class).when(
        predicted != actual, incorrect_class
    )


def error_class(er_status: str = ER_STATUS, truth_status: str = TRUTH_STATUS) -> Column:
    """Return the confusion matrix class of the matcher's status against the ground truth."""
    return classify(F.col(er_status) == MATCHED, F.col(truth_status) == MATCHED)


def is_error(class_col: str = ERROR_CLASS) -> Column:
    return F.col(class_col).isin("FP", "FN")


def class_counts(class_col: str = ERROR_CLASS, prefix: str = "") -> list[Column]:
    """Return count aggregates named ``tp``, ``fp``, ``fn`` and ``tn``, with an optional prefix."""
    return [
        F.count_if(F.col(class_col) == name.upper()).alias(prefix + name)
        for name in COUNT_COLUMNS
    ]


def classification_metrics(prefix: str = "") -> dict[str, Column]:
    """Compute precision, recall and F1 from prefixed count columns; null on division by zero."""
    tp, fp, fn = (F.col(prefix + name) for name in ("tp", "fp", "fn"))
    return {
        "precision": F.try_divide(tp, tp + fp),
        "recall": F.try_divide(tp, tp + fn),
        "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
    }
