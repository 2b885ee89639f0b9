"""Assign source records to entities on each side and compare the two clusterings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.confusion import class_counts
from pairgauge.functions.values import most_frequent
from pairgauge.operators.ranking import top_n_rows
from pairgauge.operators.reshape import unpivot_cells
from pairgauge.operators.sides import ER
from pairgauge.plans.pairs import (
    get_current_er,
    get_current_truth,
    filter_common_pairs,
    pair_up,
    read_audit_inputs,
)
from pairgauge.schema import (
    ENTITY_ID,
    ER_STATUS,
    MATCHED,
    SOURCE_KEY,
    TARGET_KEY,
    TRUTH_STATUS,
)
from pairgauge.sources.storage import materialize_with_metrics


def assign_entities(
    er: DataFrame,
    truth: DataFrame,
    exceptions: DataFrame | None = None,
    rule: MatchRule = STANDARD_RULE,
) -> DataFrame:
    """For each source on both sides, return the entity of its best accepted match per side."""
    er_id = F.col("er_entity_id")
    truth_id = F.col("truth_entity_id")
    outcome = (
        F.when(er_id == truth_id, "same")
        .when(er_id != truth_id, "different")
        .when(er_id.isNotNull(), "only_er")
        .when(truth_id.isNotNull(), "only_truth")
        .otherwise("neither")
    )
    er_best = _resolve_best_entity(get_current_er(er, rule), ER_STATUS, "er")
    truth_best = _resolve_best_entity(
        get_current_truth(truth, exceptions, rule), TRUTH_STATUS, "truth"
    )
    return er_best.join(truth_best, SOURCE_KEY).select(
        SOURCE_KEY,
        er_id,
        truth_id,
        "er_entities",
        "truth_entities",
        outcome.alias("outcome"),
    )


def _resolve_best_entity(pairs: DataFrame, status_col: str, side: str) -> DataFrame:
    """Return each source's highest-scoring matched entity and its number of matched entities."""
    score = F.col("er_score")
    # Sort NaN first, then scores descending, then null; break ties on the target key.
    sort_key = F.struct(
        F.when(F.isnan(score), 0).when(score.isNotNull(), 1).otherwise(2).alias("tier"),
        (-score).alias("negated_score"),
        TARGET_KEY,
    )
    entity = F.when(F.col(status_col) == MATCHED, F.col(ENTITY_ID))
    return (
        pairs.groupBy(SOURCE_KEY, entity.alias("entity"))
        .agg(F.min(F.when(entity.isNotNull(), sort_key)).alias("standing"))
        .groupBy(SOURCE_KEY)
        .agg(
            F.min_by("entity", "standing").alias(f"{side}_entity_id"),
            F.count("entity").alias(f"{side}_entities"),
        )
    )


def _count_entity_overlaps(assignments: DataFrame) -> DataFrame:
    """Count shared sources per entity pair, by truth ('split') and matcher ('merge') entity."""
    er_id = F.col("er_entity_id")
    truth_id = F.col("truth_entity_id")
    columns_by_kind = {
        "split": {"entity_id": truth_id, "counterpart": er_id},
        "merge": {"entity_id": er_id, "counterpart": truth_id},
    }
    return (
        assignments.where(er_id.isNotNull() & truth_id.isNotNull())
        .groupBy(er_id, truth_id)
        .agg(F.count("*").alias("shared"))
        .select(unpivot_cells("kind", columns_by_kind), "shared")
    )


def find_splits_and_merges(assignments: DataFrame) -> DataFrame:
    """Return entities on either side whose sources map to multiple entities on the other side."""
    return (
        _count_entity_overlaps(assignments)
        .groupBy("kind", "entity_id")
        .agg(
            F.sum("shared").alias("sources"),
            F.count("*").alias("counterparts"),
            most_frequent("counterpart", "shared").alias("main_counterpart"),
            (F.sum("shared") - F.max("shared")).alias("stray_sources"),
        )
        .where(F.col("counterparts") > 1)
    )


def score_clustering(assignments: DataFrame) -> DataFrame:
    """Compute pairwise, B-cubed and adjusted Rand metrics from sizes, without enumerating pairs."""

    def count_pairs(size: Column) -> Column:
        # Use decimals because the pair count of a catch-all entity can overflow a 64-bit integer.
        return (size.cast("decimal(15, 0)") * (size - 1) / 2).cast("decimal(28, 0)")

    def sum_for_kind(kind: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0))

    shared, size = F.col("shared"), F.col("size")
    entities = (
        _count_entity_overlaps(assignments)
        .groupBy("kind", "entity_id")
        .agg(
            F.sum(shared).alias("size"),
            F.sum(count_pairs(shared)).alias("shared_links"),
            (F.sum(shared**2) / F.sum(shared)).alias("purity"),
        )
    )
    totals = entities.agg(
        sum_for_kind("merge", size).alias("sources"),
        sum_for_kind("merge", count_pairs(size)).alias("er_links"),
        sum_for_kind("split", count_pairs(size)).alias("truth_links"),
        sum_for_kind("merge", F.col("shared_links")).alias("shared_links"),
        sum_for_kind("merge", F.col("purity")).alias("er_purity"),
        sum_for_kind("split", F.col("purity")).alias("truth_purity"),
    )

    link_cols = ("er_links", "truth_links", "shared_links")
    er_links, truth_links, shared_links = (
        F.col(name).cast("double") for name in link_cols
    )
    expected = er_links * F.try_divide(
        truth_links, count_pairs(F.col("sources")).cast("double")
    )
    ari_denominator = (er_links + truth_links) / 2 - expected
    return totals.select(
        "sources",
        *(F.col(name).try_cast("bigint").alias(name) for name in link_cols),
        F.try_divide(shared_links, er_links).alias("pairwise_precision"),
        F.try_divide(shared_links, truth_links).alias("pairwise_recall"),
        F.try_divide("er_purity", "sources").alias("bcubed_precision"),
        F.try_divide("truth_purity", "sources").alias("bcubed_recall"),
        F.try_divide(shared_links - expected, ari_denominator).alias("adjusted_rand"),
    )


def rank_entities_by_errors(paired: DataFrame, count: int = 100) -> DataFrame:
    """Return the matcher's top target entities by error count, with their share of all errors."""
    errors = F.col("fp") + F.col("fn")
    entities, metrics = materialize_with_metrics(
        filter_common_pairs(paired)
        .groupBy(*ER.plain(ENTITY_ID), SOURCE_KEY)
        .agg(F.count("*").alias("pairs"), *class_counts())
        .groupBy(ENTITY_ID)
        .agg(
            F.sum("pairs").alias("pairs"),
            F.count("*").alias("sources"),
            F.sum("fp").alias("fp"),
            F.sum("fn").alias("fn"),
        )
        .where(errors > 0),
        "entities",
        errors=F.sum(errors),
    )
    order = [errors.desc(), F.asc("pairs"), F.asc(ENTITY_ID)]
    ranked = top_n_rows(
        entities.where(F.col(ENTITY_ID).isNotNull()), order, count, "entity_rank"
    )
    error_share = F.try_divide(errors, F.lit(metrics["errors"] or 0))
    return ranked.select(
        "entity_rank", *entities.columns, error_share.alias("error_share")
    )


def entity_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the matcher and the truth resolve each source to the same entity."""
    return assign_entities(*read_audit_inputs(spark, data_dir))


def entity_splits_and_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find true entities that the matcher splits, and matcher entities that merge true ones."""
    return find_splits_and_merges(entity_assignments(spark, data_dir))


def entity_cluster_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the matcher's clustering of sources into entities against the truth."""
    return score_clustering(entity_assignments(spark, data_dir))


def worst_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 entities with the most misclassified pairs, such as catch-all records."""
    return rank_entities_by_errors(pair_up(*read_audit_inputs(spark, data_dir)))
