"""The threshold rule that turns a pair's scores into a match decision."""

from collections.abc import Callable, Mapping
from dataclasses import asdict

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.values import all_of, null_as_false
from pairgauge.schema import MATCHED, NOT_MATCHED, THRESHOLDS

# These thresholds are exclusive (>); all others are inclusive (>=).
STRICT_THRESHOLDS = ("er_score_min", "address_line_score")

_SUFFICIENT_TEST = "er_score_threshold"

Thresholds = MatchRule | Mapping[str, Column]
ColumnSource = Callable[[str], Column]


def get_test_column(test_name: str) -> str:
    """Return the name of the pair column that a rule test reads."""
    return (
        "er_score" if test_name in ("er_score_threshold", "er_score_min") else test_name
    )


def _passes_threshold(
    test_name: str, score: Column, threshold: Column | float
) -> Column:
    return score > threshold if test_name in STRICT_THRESHOLDS else score >= threshold


def rule_tests(
    rule: Thresholds = STANDARD_RULE, get_col: ColumnSource = F.col
) -> dict[str, Column]:
    """Build the rule's eleven test predicates, keyed by name.

    A test is null if its input is null, and NaN compares greater than any number.
    ``rule`` may map threshold names to columns to apply per-row thresholds.
    ``get_col`` resolves a pair column by name, for rows that contain both sides.
    """
    thresholds = asdict(rule) if isinstance(rule, MatchRule) else rule
    tests = {
        name: _passes_threshold(name, get_col(get_test_column(name)), thresholds[name])
        for name in THRESHOLDS
    }
    return tests | {
        "er_rank": get_col("er_rank") == 1,
        "suffix_score": get_col("suffix_score") > 0,
    }


def combine_rule_tests(tests: Mapping[str, Column]) -> Column:
    """Combine test results into a non-null match decision.

    A match must be its source's top-ranked candidate and have a positive suffix score. It must also
    pass either ``er_score_threshold``, or ``er_score_min`` and every component threshold.
    """
    meets_minimums = all_of(
        tests[name] for name in THRESHOLDS if name != _SUFFICIENT_TEST
    )
    return null_as_false(
        tests["er_rank"]
        & tests["suffix_score"]
        & (tests[_SUFFICIENT_TEST] | meets_minimums)
    )


def is_match(rule: Thresholds = STANDARD_RULE, get_col: ColumnSource = F.col) -> Column:
    return combine_rule_tests(rule_tests(rule, get_col))


def match_status(
    rule: Thresholds = STANDARD_RULE, get_col: ColumnSource = F.col
) -> Column:
    """Return 'Matched' if the pair satisfies the rule, else 'NOT Matched'."""
    return F.when(is_match(rule, get_col), MATCHED).otherwise(NOT_MATCHED)


def invert_status(status: Column) -> Column:
    return F.when(status == MATCHED, NOT_MATCHED).when(status == NOT_MATCHED, MATCHED)


def invert_status_if(condition: Column, status: Column) -> Column:
    return F.when(condition, invert_status(status)).otherwise(status)
