"""Cluster records by their accepted matches and detect transitive errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.values import null_as_false, is_confirmed_match
from pairgauge.operators.graph import find_bridges, connected_components
from pairgauge.operators.joins import lookup
from pairgauge.operators.reshape import union_labelled
from pairgauge.operators.skew import find_hot_keys_across_columns
from pairgauge.plans.pairs import (
    get_current_er,
    get_latest_pair_rows,
    get_current_truth,
    pair_up,
    read_audit_inputs,
    read_er_and_truth,
)
from pairgauge.schema import (
    ER_STATUS,
    ERROR_CLASS,
    KEYS,
    MATCHED,
    SOURCE_KEY,
    TARGET_KEY,
    TRUTH_STATUS,
)
from pairgauge.sources.storage import materialize


def build_match_edges(pairs: DataFrame, status_col: str, *extra_cols: str) -> DataFrame:
    """Return the pairs marked as matched in ``status_col`` as edges between their records."""
    matched = pairs.where(F.col(status_col) == MATCHED)
    return matched.select(
        F.col(SOURCE_KEY).alias("u"), F.col(TARGET_KEY).alias("v"), *extra_cols
    )


def cluster_records(
    er: DataFrame,
    truth: DataFrame,
    exceptions: DataFrame | None = None,
    rule: MatchRule = STANDARD_RULE,
) -> DataFrame:
    """Return each linked record's cluster key (the smallest member key) and size, per side."""
    edges_by_side = {
        "er": build_match_edges(get_current_er(er, rule), ER_STATUS),
        "truth": build_match_edges(
            get_current_truth(truth, exceptions, rule), TRUTH_STATUS
        ),
    }
    # Cluster both sides in one run; the '<side>:' key prefix keeps the two graphs disjoint.
    edges = union_labelled("side", edges_by_side).select(
        *(F.concat_ws(":", "side", endpoint).alias(endpoint) for endpoint in ("u", "v"))
    )
    side = F.substring_index("vertex", ":", 1)
    return connected_components(edges).select(
        side.alias("side"),
        F.substr("vertex", F.length(side) + 2).alias("record_key"),
        F.substr("component", F.length(side) + 2).alias("cluster_key"),
        F.col("component_size").alias("cluster_size"),
    )


def find_transitive_errors(
    er: DataFrame, truth: DataFrame, rule: MatchRule = STANDARD_RULE
) -> DataFrame:
    """Return pairs whose verdict contradicts the transitive closure of the matcher's links."""
    edges = materialize(build_match_edges(get_current_er(er, rule), ER_STATUS), "links")
    clusters = materialize(connected_components(edges), "clusters")

    reviewed = get_latest_pair_rows(truth).select(
        *KEYS, is_confirmed_match().alias("confirmed")
    )
    reviewed = reviewed.where(F.col("confirmed").isNotNull())
    hot_keys = find_hot_keys_across_columns(truth, KEYS)
    for role, key in (("source", SOURCE_KEY), ("target", TARGET_KEY)):
        membership = clusters.select(
            "vertex", F.struct("component", "component_size").alias(role)
        )
        reviewed = lookup(reviewed, membership, {key: "vertex"}, crowds=hot_keys)

    same_cluster = null_as_false(F.col("source.component") == F.col("target.component"))
    is_connected = (F.col(SOURCE_KEY) == F.col(TARGET_KEY)) | same_cluster
    errors = reviewed.where(is_connected != F.col("confirmed")).withColumns(
        {"low": F.least(*KEYS), "high": F.greatest(*KEYS)}
    )
    direct = edges.groupBy(
        F.least("u", "v").alias("low"), F.greatest("u", "v").alias("high")
    )
    return errors.join(
        direct.agg(F.count("*").alias("links")), ["low", "high"], "left"
    ).select(
        *KEYS,
        F.when(F.col("confirmed"), "wrongly_apart")
        .otherwise("wrongly_together")
        .alias("kind"),
        F.col("links").isNotNull().alias("direct"),
        F.coalesce("source.component_size", F.lit(1)).alias("source_cluster_size"),
        F.coalesce("target.component_size", F.lit(1)).alias("target_cluster_size"),
    )


def measure_false_links(paired: DataFrame) -> DataFrame:
    """Return each false positive with the sizes of the two components its removal would leave.

    ``paired`` must include matcher pairs missing from the truth, since they also link records.
    """
    edge_stats = find_bridges(build_match_edges(paired, ER_STATUS, ERROR_CLASS))
    return edge_stats.where(F.col(ERROR_CLASS) == "FP").select(
        F.col("u").alias(SOURCE_KEY),
        F.col("v").alias(TARGET_KEY),
        F.col("component_size").alias("cluster_size"),
        "is_bridge",
        F.col("u_side").alias("source_side"),
        F.col("v_side").alias("target_side"),
    )


def linked_record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clusters of linked records for the matcher and for the truth."""
    return cluster_records(*read_audit_inputs(spark, data_dir))


def transitive_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewed pairs that are wrongly connected or disconnected under transitive closure."""
    return find_transitive_errors(*read_er_and_truth(spark, data_dir))


def false_link_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many records each false positive alone merges into one cluster."""
    return measure_false_links(pair_up(*read_audit_inputs(spark, data_dir), how="left"))
