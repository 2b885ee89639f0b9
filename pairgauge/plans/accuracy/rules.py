"""What-if analyses of the match rule, with the ground truth status held fixed."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.confusion import COUNT_COLUMNS, classification_metrics
from pairgauge.functions.rule import (
    combine_rule_tests,
    is_match,
    rule_tests,
    get_test_column,
)
from pairgauge.functions.values import null_as_false, literal_struct_array
from pairgauge.operators.reshape import unpivot_cells, union_all
from pairgauge.operators.sides import ER
from pairgauge.plans.pairs import filter_common_pairs, pair_up, read_audit_inputs
from pairgauge.schema import (
    ER_STATUS,
    ERROR_CLASS,
    MATCHED,
    RULE_SET_TABLE,
    RULE_SET_TYPES,
    SCORES,
    THRESHOLDS,
    TRUTH_STATUS,
)
from pairgauge.sources.tables import read_table

# Maximum number of rule sets inlined into the query plan for one pass over the pairs.
RULES_PER_PASS = 512


def apply_rule_sets(
    pairs: DataFrame, rule_sets: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Return one row per pair and rule set, with ``rule_set``, thresholds and an ``accepted`` flag.

    Rule sets are configuration and do not grow with the data. They are inlined as literals, a
    bounded number per pass, and the exploded rows exist only inside the task that aggregates them.
    """
    accepted = is_match({name: F.col(f"rule.{name}") for name in THRESHOLDS})
    exploded_chunks = (
        pairs.withColumn("rule", F.explode(literal_struct_array(chunk, RULE_SET_TYPES)))
        for chunk in _chunk_rule_sets(rule_sets, rules_per_pass)
    )
    return union_all(exploded_chunks).withColumns(
        {"rule_set": F.col("rule.rule_set"), "accepted": accepted}
    )


def _chunk_rule_sets(
    rule_sets: DataFrame, size: int
) -> Iterator[Sequence[Mapping[str, Any]]]:
    """Yield the rule sets in chunks of at most ``size``, or one empty chunk if there are none."""
    rows = (row.asDict() for row in rule_sets.select(*RULE_SET_TYPES).collect())
    yield list(islice(rows, size))
    while chunk := list(islice(rows, size)):
        yield chunk


def compare_rule_sets(
    paired: DataFrame, rule_sets: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Compute each rule set's confusion matrix, number of changed decisions and F1 rank."""
    pairs = filter_common_pairs(paired).select(
        *ER.plain(*SCORES, "er_rank"),
        (F.col(ER_STATUS) == MATCHED).alias("accepted_now"),
        (F.col(TRUTH_STATUS) == MATCHED).alias("positive"),
    )
    accepted = F.col("accepted")
    positive = F.col("positive")
    counts = (
        apply_rule_sets(pairs, rule_sets, rules_per_pass)
        .groupBy("rule_set")
        .agg(
            F.count_if(accepted & positive).alias("tp"),
            F.count_if(accepted & ~positive).alias("fp"),
            F.count_if(~accepted & positive).alias("fn"),
            F.count_if(~accepted & ~positive).alias("tn"),
            F.count_if(accepted != F.col("accepted_now")).alias("changed"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per rule set.
    f1_rank = F.rank().over(Window.orderBy(F.desc("f1")))
    return (
        rule_sets.select("rule_set")
        .join(counts, "rule_set", "left")
        .fillna(0)
        .withColumns(classification_metrics())
        .select("rule_set", *COUNT_COLUMNS, *classification_metrics(), "changed")
        .withColumn("f1_rank", F.when(F.col("f1").isNotNull(), f1_rank))
    )


def explain_failures(paired: DataFrame, rule: MatchRule = STANDARD_RULE) -> DataFrame:
    """Count the false negatives that fail each rule test, and measure the effect of skipping it."""
    tests = {name: null_as_false(test) for name, test in rule_tests(rule, ER).items()}
    test_results = {name: F.col(f"passes_{name}") for name in tests}
    evaluated = filter_common_pairs(paired).withColumns(
        {f"passes_{name}": test for name, test in tests.items()}
    )
    is_fn = F.col(ERROR_CLASS) == "FN"
    is_tn = F.col(ERROR_CLASS) == "TN"
    metrics = {}
    for name, passed in test_results.items():
        accepted_if_skipped = combine_rule_tests(test_results | {name: F.lit(True)})
        metrics[name] = {
            "fn_failing": F.count_if(is_fn & ~passed),
            "fn_null": F.count_if(is_fn & ER(get_test_column(name)).isNull()),
            "fn_gained": F.count_if(is_fn & accepted_if_skipped),
            "fp_added": F.count_if(is_tn & accepted_if_skipped),
        }
    return evaluated.select(unpivot_cells("test_name", metrics))


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all candidate threshold sets on the matcher's scores and rank them by F1."""
    paired = pair_up(*read_audit_inputs(spark, data_dir))
    return compare_rule_sets(paired, read_table(spark, data_dir, RULE_SET_TABLE))


def rule_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rule tests cause false negatives and the effect of skipping each one."""
    return explain_failures(pair_up(*read_audit_inputs(spark, data_dir)))
