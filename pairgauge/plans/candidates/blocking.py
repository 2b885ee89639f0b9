"""Evaluate blocking keys by the candidate pairs they generate and the matches they cover."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.functions.values import all_of, is_confirmed_match
from pairgauge.operators.reshape import (
    unpivot_cells,
    union_labelled,
    add_missing_labels,
)
from pairgauge.plans.candidates.records import (
    ATTRIBUTES,
    ROLES,
    attribute_matches,
    get_latest_records,
    join_records,
)
from pairgauge.plans.pairs import (
    IS_EXCEPTION,
    get_latest_pair_rows,
    get_exception_pairs,
    read_er_and_truth,
)
from pairgauge.schema import KEYS
from pairgauge.sources.storage import materialize_with_metrics

BLOCKING_KEYS = {
    ",".join(attrs): attrs
    for size in (1, 2)
    for attrs in combinations(ATTRIBUTES, size)
}


def evaluate_blocking_keys(er: DataFrame, truth: DataFrame) -> DataFrame:
    """Count candidates and matches among truth records per one- or two-attribute blocking key.

    Candidate pairs are never materialized. A block of s sources and t targets has s * t of them, so
    even a state that contains a third of all records aggregates to a single row.
    """
    records_by_role = {role: get_latest_records(truth, role) for role in ROLES}
    confirmed_df, metrics = materialize_with_metrics(
        get_latest_pair_rows(truth)
        .where(is_confirmed_match())
        .join(get_exception_pairs(er).hint("merge"), list(KEYS), "left")
        .select(*KEYS, IS_EXCEPTION),
        "confirmed",
        pairs=F.count("*"),
    )
    counts_df = _count_candidates(records_by_role).join(
        _count_matches(confirmed_df, records_by_role), "blocking_key", "left"
    )
    total_pairs = float(
        records_by_role["source"].count() * records_by_role["target"].count()
    )
    count_columns = ["candidates", "matches", "recovered"]
    return add_missing_labels(
        counts_df, "blocking_key", BLOCKING_KEYS, count_columns
    ).withColumns(
        {
            "completeness": F.try_divide("matches", F.lit(metrics["pairs"])),
            "reduction_ratio": 1 - F.try_divide("candidates", F.lit(total_pairs)),
        }
    )


def _count_candidates(records_by_role: dict[str, DataFrame]) -> DataFrame:
    def unpivot_blocking_keys(role: str) -> DataFrame:
        key_values = {
            key: {
                "first": F.col(f"{role}_{attrs[0]}"),
                "last": F.col(f"{role}_{attrs[-1]}"),
            }
            for key, attrs in BLOCKING_KEYS.items()
        }
        return (
            records_by_role[role]
            .select(unpivot_cells("blocking_key", key_values))
            .dropna()
        )

    source_count, target_count = (F.count_if(F.col("role") == role) for role in ROLES)
    return (
        union_labelled("role", {role: unpivot_blocking_keys(role) for role in ROLES})
        .groupBy("blocking_key", "first", "last")
        .agg((source_count * target_count).alias("candidates"))
        .groupBy("blocking_key")
        .agg(F.sum("candidates").alias("candidates"))
    )


def _count_matches(
    confirmed_df: DataFrame, records_by_role: dict[str, DataFrame]
) -> DataFrame:
    """Count confirmed pairs per blocking key, pre-aggregating to the few agreement patterns."""
    patterns_df = (
        join_records(confirmed_df, records_by_role)
        .groupBy(*(attribute_matches(name).alias(name) for name in ATTRIBUTES))
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col(IS_EXCEPTION).isNull()).alias("recovered"),
        )
    )
    conditions = {
        key: {"found": all_of(map(F.col, attrs))}
        for key, attrs in BLOCKING_KEYS.items()
    }
    return (
        patterns_df.select(
            "matches", "recovered", unpivot_cells("blocking_key", conditions)
        )
        .where("found")
        .groupBy("blocking_key")
        .agg(*(F.sum(name).alias(name) for name in ("matches", "recovered")))
    )


def blocking_key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pair completeness and reduction ratio of each blocking key."""
    return evaluate_blocking_keys(*read_er_and_truth(spark, data_dir))
