"""Tuning the rule's nine thresholds for F1 against the human verdicts.

The search is a greedy coordinate ascent over all training pairs. With the other thresholds fixed, a
pair is accepted either whatever one threshold is, or never, or up to some highest value of it. One
aggregation counts the pairs by that value for all nine thresholds at once. It yields the exact F1
of every single move, in at most about 9,000 rows, and the best move is taken.
"""

from collections.abc import Callable
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.rule import (
    STRICT_THRESHOLDS,
    combine_rule_tests,
    is_match,
    rule_tests,
    get_test_column,
)
from pairgauge.functions.values import (
    all_of,
    null_as_false,
    is_confirmed_match,
    literal_struct_array,
)
from pairgauge.operators.reshape import unpivot_cells, union_all
from pairgauge.operators.sides import ER
from pairgauge.plans.accuracy.rules import apply_rule_sets
from pairgauge.plans.learning.folds import is_held_out
from pairgauge.plans.pairs import filter_common_pairs, pair_up, read_er_and_truth
from pairgauge.schema import RULE_SET_TABLE, RULE_SET_TYPES, SCORES, THRESHOLDS
from pairgauge.sources.storage import materialize_with_metrics
from pairgauge.sources.tables import create_literal_table, read_table

# A move has to raise the training F1 by more than this; smaller gains mostly fit noise.
MIN_GAIN = 0.0005

_GRID_STEPS = 1000
_NEIGHBOR_STEP = 0.01

# By threshold and the highest value of it that accepts them: the confirmed pairs and all pairs.
LimitCounts = dict[tuple[str, float], tuple[int, int]]


def tune_rule(
    paired: DataFrame, rule_sets: DataFrame, min_gain: float = MIN_GAIN
) -> DataFrame:
    """One row with the tuned thresholds, and their and the standard rule's F1 on both splits.

    The search starts from the best of the standard rule and the given rule sets.
    """
    held_out = F.col("held_out")
    confirmed = F.col("confirmed")
    pairs, totals = materialize_with_metrics(
        filter_common_pairs(paired)
        .select(
            *ER.plain(*SCORES, "er_rank"),
            is_confirmed_match().alias("confirmed"),
            is_held_out().alias("held_out"),
        )
        .where(confirmed.isNotNull()),
        "examples",
        positives=F.count_if(confirmed & ~held_out),
    )
    training = pairs.where(~held_out)
    rule = _select_initial_rule(training, rule_sets)
    count_limits = _make_limit_counter(training)
    while better := _find_best_update(
        rule, count_limits(rule), totals["positives"], min_gain
    ):
        rule = better

    tuned = is_match(rule)
    standard = is_match(STANDARD_RULE)
    return pairs.agg(
        *(F.lit(value).alias(name) for name, value in asdict(rule).items()),
        _f1(tuned, ~held_out).alias("train_f1"),
        _f1(tuned, held_out).alias("held_out_f1"),
        _f1(standard, ~held_out).alias("standard_train_f1"),
        _f1(standard, held_out).alias("standard_held_out_f1"),
    )


def _f1(accepted: Column, among: Column) -> Column:
    """An aggregate: the F1 of a decision on some of the pairs, or 0 where it is undefined."""
    confirmed = F.col("confirmed")
    sizes = F.count_if(among & accepted) + F.count_if(among & confirmed)
    return F.coalesce(
        F.try_divide(2 * F.count_if(among & accepted & confirmed), sizes), F.lit(0.0)
    )


def _select_initial_rule(training: DataFrame, rule_sets: DataFrame) -> MatchRule:
    standard = create_literal_table(
        training.sparkSession, [asdict(STANDARD_RULE)], RULE_SET_TYPES
    )
    in_range = rule_sets.where(all_of(F.col(name).between(0, 1) for name in THRESHOLDS))
    best = (
        apply_rule_sets(training, union_all([standard, in_range]))
        .groupBy("rule_set", *(f"rule.{name}" for name in THRESHOLDS))
        .agg(_f1(F.col("accepted"), F.lit(True)).alias("f1"))
        .orderBy(F.desc("f1"), "rule_set")
        .first()
    )
    return (
        MatchRule(**{name: best[name] for name in THRESHOLDS})
        if best
        else STANDARD_RULE
    )


def _find_best_update(
    rule: MatchRule, counts: LimitCounts, positives: int, min_gain: float
) -> MatchRule | None:
    """The rule after the change of one threshold that gains most, if any gains enough."""
    moves = []
    for name, current in asdict(rule).items():
        f1, tp, accepted = {}, 0, 0
        grid = (step / _GRID_STEPS for step in range(_GRID_STEPS + 1))
        for value in sorted({*grid, *_neighbor_thresholds(current)}, reverse=True):
            more_tp, more_accepted = counts.get((name, value), (0, 0))
            tp = tp + more_tp
            accepted = accepted + more_accepted
            f1[value] = 2 * tp / (accepted + positives) if tp else 0.0
        # Among equal gains, a short decimal wins, and then the smaller step.
        moves += [
            (
                f1[value] - f1[current],
                _is_on_grid(value),
                -abs(value - current),
                name,
                value,
            )
            for value in f1
        ]
    gain, *_, name, value = max(moves)
    return replace(rule, **{name: value}) if gain > min_gain else None


def _make_limit_counter(training: DataFrame) -> Callable[[MatchRule], LimitCounts]:
    """A function that counts the pairs by limit under a rule, in one pass.

    The rule enters as a column, so that every pass runs the same generated code.
    """
    current = {name: F.col(f"rule.{name}") for name in THRESHOLDS}
    tests = {name: null_as_false(test) for name, test in rule_tests(current).items()}
    outcomes = {name: F.col(f"passes_{name}") for name in tests}
    cells = {
        name: {
            "score": F.col(get_test_column(name)),
            "current": current[name],
            "regardless": combine_rule_tests(outcomes | {name: F.lit(False)}),
            "if_passed": combine_rule_tests(outcomes | {name: F.lit(True)}),
        }
        for name in THRESHOLDS
    }
    per_threshold = unpivot_cells("threshold", cells)
    limit = F.when(F.col("regardless"), 1.0).when(
        F.col("if_passed"), _highest_passed_threshold()
    )
    eligible = training.where(tests["er_rank"] & tests["suffix_score"])

    def count_limits(rule: MatchRule) -> LimitCounts:
        counts = (
            eligible.withColumn(
                "rule", F.explode(literal_struct_array([asdict(rule)], RULE_SET_TYPES))
            )
            .withColumns({f"passes_{name}": test for name, test in tests.items()})
            .select("confirmed", per_threshold)
            .groupBy("threshold", limit)
            .agg(F.count_if("confirmed"), F.count("*"))
        )
        return {
            (name, value): (tp, pairs) for name, value, tp, pairs in counts.collect()
        }

    return count_limits


def _highest_passed_threshold() -> Column:
    """The highest value on the grid or around the current one that a score passes, if any."""
    score, current = F.col("score"), F.col("current")
    step = F.rint(F.when(score > 1, 1.0).when(score >= 0, score) * _GRID_STEPS)
    on_grid = step / _GRID_STEPS, (step - 1) / _GRID_STEPS
    around = (
        current,
        F.greatest(current - _NEIGHBOR_STEP, F.lit(0)),
        F.least(current + _NEIGHBOR_STEP, F.lit(1)),
    )
    is_strict = F.col("threshold").isin(*STRICT_THRESHOLDS)
    passed = (
        F.when((score > value) | ((score == value) & ~is_strict), value)
        for value in (*on_grid, *around)
    )
    return F.greatest(*passed)


def _neighbor_thresholds(value: float) -> set[float]:
    """A threshold and its close neighbours, which are tried even where they are off the grid."""
    return {value, max(value - _NEIGHBOR_STEP, 0.0), min(value + _NEIGHBOR_STEP, 1.0)}


def _is_on_grid(value: float) -> bool:
    return round(value * _GRID_STEPS) / _GRID_STEPS == value


def learned_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the rule's thresholds on the verdicts and report the gain on held-out pairs."""
    paired = pair_up(*read_er_and_truth(spark, data_dir))
    return tune_rule(paired, read_table(spark, data_dir, RULE_SET_TABLE))
