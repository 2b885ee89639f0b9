"""Load matcher and truth tables with their match status, and classify matcher pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.confusion import error_class
from pairgauge.functions.rule import match_status
from pairgauge.operators.ranking import get_latest_rows
from pairgauge.operators.reshape import fill_blank_text, union_labelled
from pairgauge.operators.skew import find_hot_keys
from pairgauge.plans.pairs import apply_exceptions, get_current_truth, read_audit_inputs
from pairgauge.schema import (
    ER_STATUS,
    ER_TABLE,
    ERROR_CLASS,
    EXCEPTION_TABLE,
    KEYS,
    PAIR_COLUMNS,
    REVIEW,
    ROW_ID,
    TRUTH_STATUS,
    TRUTH_TABLE,
)
from pairgauge.sources.tables import resolve_table, read_table, read_tables

ER_VIEW = "source_data_view"
TRUTH_VIEW = "target_data_view"


def load_er(
    table: DataFrame | str,
    columns: Sequence[str] = PAIR_COLUMNS,
    rule: MatchRule = STANDARD_RULE,
) -> DataFrame:
    """Load all rows of a matcher table with the given columns and ``match_status_er``.

    The rule uses the table's score columns even if they are not in ``columns``.
    """
    return resolve_table(table).select(
        ROW_ID, *columns, match_status(rule).alias(ER_STATUS)
    )


def load_truth(
    table: DataFrame | str,
    exceptions: DataFrame | None = None,
    columns: Sequence[str] = PAIR_COLUMNS,
    rule: MatchRule = STANDARD_RULE,
) -> DataFrame:
    """Load all truth rows with a rule-based ``match_status_manual``, inverted for exceptions."""
    rule_status = match_status(rule).alias(TRUTH_STATUS)
    truth_df = resolve_table(table).select(ROW_ID, *columns, rule_status, REVIEW)
    if exceptions is None:
        return truth_df
    return apply_exceptions(truth_df, exceptions, find_hot_keys(truth_df, KEYS))


def latest_er(
    er: DataFrame,
    columns: Sequence[str] = PAIR_COLUMNS,
    rule: MatchRule = STANDARD_RULE,
) -> DataFrame:
    """Return the ``load_er`` row with the highest row id per pair, treating null keys as equal."""
    return get_latest_rows(load_er(er, columns, rule), KEYS, [ROW_ID])


def classify_pairs(
    er: DataFrame,
    truth: DataFrame,
    exceptions: DataFrame | None = None,
    columns: Sequence[str] = PAIR_COLUMNS,
    rule: MatchRule = STANDARD_RULE,
) -> DataFrame:
    """Return the ``latest_er`` rows with each pair's confusion matrix class.

    The class is null if the pair is not in the truth table or has a null key.
    """
    pairs_df = latest_er(er, columns, rule)
    truth_status_df = get_current_truth(truth, exceptions, rule).select(
        *KEYS, TRUTH_STATUS
    )
    return pairs_df.join(truth_status_df.hint("merge"), list(KEYS), "left").select(
        *pairs_df.columns, error_class().alias(ERROR_CLASS)
    )


def prepare_for_display(
    classified_df: DataFrame, truth: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Register both inputs unchanged as temp views, and return them with 'null' for blank text."""
    classified_df.createOrReplaceTempView(ER_VIEW)
    truth.createOrReplaceTempView(TRUTH_VIEW)
    return fill_blank_text(classified_df), fill_blank_text(truth)


def er_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match status of each matcher row using the threshold rule."""
    return load_er(read_table(spark, data_dir, ER_TABLE))


def truth_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match status of each truth row using the rule and the exception list."""
    return load_truth(*read_tables(spark, data_dir, TRUTH_TABLE, EXCEPTION_TABLE))


def error_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each matcher pair as a true or false positive or negative."""
    return classify_pairs(*read_audit_inputs(spark, data_dir))


def null_filled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union matcher and truth rows for display, replacing null and empty strings with 'null'."""
    er, truth, exceptions = read_audit_inputs(spark, data_dir)
    er_display_df, truth_display_df = prepare_for_display(
        classify_pairs(er, truth, exceptions), load_truth(truth, exceptions)
    )
    sides = {
        "er": er_display_df.withColumnRenamed(ER_STATUS, "match_status"),
        "truth": truth_display_df.withColumnRenamed(TRUTH_STATUS, "match_status"),
    }
    return union_labelled("side", sides)
