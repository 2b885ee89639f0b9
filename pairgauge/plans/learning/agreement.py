"""Unsupervised estimation of Fellegi-Sunter field weights.

The model uses only a pair's agreement pattern: which of its eight components pass their test.
Spark counts the pairs per pattern in one pass. Expectation-maximisation (EM) then runs on at most
256 counts and gives the same result as it would on the individual pairs.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.rule import rule_tests
from pairgauge.functions.values import null_as_false
from pairgauge.plans.pairs import get_latest_pair_rows
from pairgauge.schema import COMPONENT_SCORES, ER_TABLE
from pairgauge.sources.tables import create_literal_table, read_table

_START_MATCH_SHARE = 0.3
_START_M = 0.9
_START_U = 0.1
_PROBABILITY_BOUNDS = (0.000001, 0.999999)
_WEIGHT_TYPES = {
    "score_name": "string",
    "m": "double",
    "u": "double",
    "match_share": "double",
}


def estimate_weights(
    er: DataFrame, rule: MatchRule = STANDARD_RULE, iterations: int = 20
) -> DataFrame:
    """Estimate component weights and agreement rates in matches (``m``) and non-matches (``u``)."""
    tests = rule_tests(rule)
    agreements = er.withColumns(
        {name: null_as_false(tests[name]) for name in COMPONENT_SCORES}
    )
    pattern_counts = (
        get_latest_pair_rows(agreements).groupBy(*COMPONENT_SCORES).count().collect()
    )

    rows = []
    if pattern_counts:
        matrix = np.array(sorted(pattern_counts), dtype=float)
        prior, m, u = _fit_em(matrix[:, :-1], matrix[:, -1], iterations)
        rows = [
            dict(zip(_WEIGHT_TYPES, (*row, prior)))
            for row in zip(COMPONENT_SCORES, m, u)
        ]
    return create_literal_table(er.sparkSession, rows, _WEIGHT_TYPES).withColumns(
        {
            "agree_weight": F.log2(F.col("m") / F.col("u")),
            "disagree_weight": F.log2((1 - F.col("m")) / (1 - F.col("u"))),
        }
    )


def _fit_em(
    patterns: np.ndarray, counts: np.ndarray, iterations: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run EM on binary agreement patterns and their counts; return the match prior, m and u."""
    prior = _START_MATCH_SHARE
    m = np.full(patterns.shape[1], _START_M)
    u = np.full(patterns.shape[1], _START_U)
    for _ in range(iterations):
        joint_match = prior * np.where(patterns, m, 1 - m).prod(axis=1)
        joint_non_match = (1 - prior) * np.where(patterns, u, 1 - u).prod(axis=1)
        matches = counts * joint_match / (joint_match + joint_non_match)
        non_matches = counts * joint_non_match / (joint_match + joint_non_match)
        prior = np.clip(matches.sum() / counts.sum(), *_PROBABILITY_BOUNDS)
        m = np.clip(matches @ patterns / matches.sum(), *_PROBABILITY_BOUNDS)
        u = np.clip(non_matches @ patterns / non_matches.sum(), *_PROBABILITY_BOUNDS)
    return prior, m, u


def agreement_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strongly agreement on each field predicts a match, as a check on the rule."""
    return estimate_weights(read_table(spark, data_dir, ER_TABLE))
