"""Cell-level differences for pairs present in both the matcher output and the ground truth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.functions.confusion import is_error
from pairgauge.functions.names import has_common_fragment, has_common_word
from pairgauge.functions.values import any_of, is_blank, is_finite
from pairgauge.operators.ordered import with_running_totals, sort_into_slices
from pairgauge.operators.reshape import unpivot_cells, add_missing_labels
from pairgauge.operators.sides import ER, TRUTH
from pairgauge.plans.pairs import (
    filter_common_pairs,
    pair_up,
    read_audit_inputs,
    read_er_and_truth,
)
from pairgauge.schema import (
    KEYS,
    NAME_COLUMNS,
    SCORES,
    TEXT_VALUE_COLUMNS,
    VALUE_COLUMNS,
)

SCORE_TOLERANCE = 0.000001

_MAX_EDIT_DISTANCE = 2
_SCORE_CHANGES = ("not_comparable", "identical", "noise", "higher", "lower")


def differs(name: str) -> Column:
    """Check whether the sides differ in a column. Null equals null but not ''; NaN equals NaN."""
    return ~ER(name).eqNullSafe(TRUTH(name))


def names_swapped(name: str) -> Column:
    """Check whether first and last names are swapped between the sides; false for other columns."""
    role, _, field = name.partition("_")
    if field not in ("first_name", "last_name"):
        return F.lit(False)
    first = f"{role}_first_name"
    last = f"{role}_last_name"
    return (ER(first) == TRUTH(last)) & (ER(last) == TRUTH(first))


def classify_text_difference(er: Column, truth: Column, is_swapped: Column) -> Column:
    """Classify the difference between two unequal strings, checking the least severe kind first."""

    def normalize(text: Column) -> Column:
        return F.replace(F.lower(text), F.lit(" "))

    return (
        F.when(is_blank(er) & is_blank(truth), "null_vs_empty")
        .when(is_blank(er), "absent_in_er")
        .when(is_blank(truth), "absent_in_truth")
        .when(normalize(er) == normalize(truth), "case_or_space")
        .when(is_swapped, "swapped_names")
        .when(F.levenshtein(er, truth, _MAX_EDIT_DISTANCE) >= 0, "near")
        .otherwise("other")
    )


def classify_score_change(
    er: Column, truth: Column, tolerance: float = SCORE_TOLERANCE
) -> Column:
    """Classify the matcher score against the ground truth; deltas within tolerance are noise."""
    return (
        F.when(~(is_finite(er) & is_finite(truth)), "not_comparable")
        .when(er == truth, "identical")
        .when(F.abs(er - truth) <= tolerance, "noise")
        .when(er > truth, "higher")
        .otherwise("lower")
    )


def find_text_differences(paired: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per pair and mismatched text column, with the values from both sides."""
    cells = {
        name: {
            "er_value": ER(name),
            "truth_value": TRUTH(name),
            "swapped": names_swapped(name),
        }
        for name in columns
    }
    return (
        filter_common_pairs(paired)
        .where(any_of(map(differs, columns)))
        .select(*KEYS, unpivot_cells("column_name", cells))
        .where(~F.col("er_value").eqNullSafe(F.col("truth_value")))
    )


def classify_differences(paired: DataFrame) -> DataFrame:
    """Return every mismatched attribute and entity ID with its ``kind`` of difference."""
    kind = classify_text_difference(
        F.col("er_value"), F.col("truth_value"), F.col("swapped")
    )
    return (
        find_text_differences(paired, TEXT_VALUE_COLUMNS)
        .withColumn("kind", kind)
        .drop("swapped")
    )


def compare_source_names(paired: DataFrame) -> DataFrame:
    """Return every mismatched source name with flags for fragment overlap and word overlap."""
    values = F.col("er_value"), F.col("truth_value")
    overlaps = {
        "raw_overlap": has_common_fragment(*values),
        "word_overlap": has_common_word(*values),
    }
    return (
        find_text_differences(paired, NAME_COLUMNS)
        .withColumns(overlaps)
        .drop("swapped")
    )


def compute_difference_rates(paired: DataFrame) -> DataFrame:
    """Compute per-column mismatch rates and decision error rates for differing and equal values.

    Pairs are pre-aggregated by mismatch pattern, so only a few patterns, rather than every pair,
    are exploded into one row for each of the 27 columns.
    """
    states = (
        F.when(~differs(name), "=")
        .when(ER(name).isNull(), "e")
        .when(TRUTH(name).isNull(), "t")
        .otherwise("x")
        for name in VALUE_COLUMNS
    )
    patterns = (
        filter_common_pairs(paired)
        .groupBy(F.concat(*states).alias("states"), is_error().alias("is_error"))
        .agg(F.count("*").alias("pairs"))
    )
    state = F.substring("states", F.col("position") + 1, F.lit(1))
    has_error = F.col("is_error")
    conditions = {
        "pairs": F.lit(True),
        "differing": state != "=",
        "null_in_er": state == "e",
        "null_in_truth": state == "t",
        "differing_errors": has_error & (state != "="),
        "equal_errors": has_error & (state == "="),
    }
    counts = (
        patterns.select(
            "*",
            F.posexplode(F.lit(list(VALUE_COLUMNS))).alias("position", "column_name"),
        )
        .groupBy("column_name")
        .agg(
            *(
                F.sum(F.when(condition, F.col("pairs"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return add_missing_labels(
        counts, "column_name", VALUE_COLUMNS, list(conditions)
    ).select(
        "column_name",
        "pairs",
        "differing",
        "null_in_er",
        "null_in_truth",
        F.try_divide("differing", "pairs").alias("rate"),
        "differing_errors",
        F.try_divide("differing_errors", "differing").alias("error_rate_differing"),
        F.try_divide("equal_errors", F.col("pairs") - F.col("differing")).alias(
            "error_rate_equal"
        ),
    )


def compare_scores(paired: DataFrame, tolerance: float = SCORE_TOLERANCE) -> DataFrame:
    """For each score, count pairs by change type and summarize absolute deltas above tolerance.

    The median is exact. It is computed from cumulative counts of the distinct deltas, so no task
    has to hold all of a score's values in memory.
    """
    er = F.col("er_value")
    truth = F.col("truth_value")
    change = F.col("change")
    cells = {
        name: {"er_value": ER(name), "truth_value": TRUTH(name)} for name in SCORES
    }
    abs_delta = F.when(change.isin("higher", "lower"), F.abs(er - truth))
    delta_counts = (
        filter_common_pairs(paired)
        .select(unpivot_cells("score_name", cells))
        .withColumn("change", classify_score_change(er, truth, tolerance))
        .groupBy("score_name", abs_delta.alias("size"))
        .agg(*(F.count_if(change == name).alias(name) for name in _SCORE_CHANGES))
        .withColumn("changed", F.col("higher") + F.col("lower"))
    )
    sorted_counts = sort_into_slices(delta_counts, ["score_name", "size"])

    delta = F.col("size")
    num_changed = F.col("changed")
    total = F.col("changed_total")
    twice_cumulative = 2 * (F.col("changed_before") + num_changed)
    middle_sum = F.min(F.when(twice_cumulative >= total, delta)) + F.min(
        F.when(twice_cumulative > total, delta)
    )
    summary = (
        with_running_totals(sorted_counts, ["score_name"], ["size"], ["changed"])
        .groupBy("score_name")
        .agg(
            *(F.sum(name).alias(name) for name in _SCORE_CHANGES),
            F.try_divide(F.sum(delta * num_changed), F.sum(num_changed)).alias(
                "mean_change"
            ),
            (middle_sum / 2).alias("median_change"),
            F.max(delta).alias("max_change"),
        )
    )
    return add_missing_labels(summary, "score_name", SCORES, _SCORE_CHANGES)


def cell_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every mismatched text value to separate formatting noise from real changes."""
    return classify_differences(pair_up(*read_er_and_truth(spark, data_dir)))


def name_token_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the two versions of each mismatched source name share a token."""
    return compare_source_names(pair_up(*read_er_and_truth(spark, data_dir)))


def column_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's mismatch rate and how often mismatches coincide with decision errors."""
    return compute_difference_rates(pair_up(*read_audit_inputs(spark, data_dir)))


def score_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matcher and ground truth scores, using a tolerance to separate noise from changes."""
    return compare_scores(pair_up(*read_er_and_truth(spark, data_dir)))
