"""Resolve merged entity ids to their surviving ids and explain the resulting mismatches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.operators.chains import resolve_chains
from pairgauge.operators.joins import lookup
from pairgauge.operators.ranking import get_latest_rows
from pairgauge.operators.sides import ER, TRUTH
from pairgauge.operators.skew import find_hot_keys_across_columns
from pairgauge.plans.pairs import filter_common_pairs, pair_up, read_er_and_truth
from pairgauge.schema import ENTITY_ID, KEYS, MERGE_TABLE
from pairgauge.sources.storage import materialize
from pairgauge.sources.tables import read_table


def resolve_merges(merges: DataFrame) -> DataFrame:
    """Map each retired id to the final id in its merge chain, or flag the chain as ``cyclic``.

    If an id was merged more than once, its latest merge is used.
    """
    old = F.col("old_entity_id")
    new = F.col("new_entity_id")
    latest = get_latest_rows(
        merges.where(old != new), ["old_entity_id"], ["merged_at", "merge_id"]
    )
    return resolve_chains(latest.select(old.alias("node"), new.alias("next"))).select(
        F.col("node").alias("entity_id"),
        F.col("end").alias("surviving_entity_id"),
        F.col("hops").try_cast("int").alias("hops"),
        F.col("end").isNull().alias("cyclic"),
    )


def explain_entity_mismatches(paired: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return pairs whose entity ids differ, with both ids resolved by ``resolve_merges``."""
    pairs = materialize(
        filter_common_pairs(paired)
        .where(~ER(ENTITY_ID).eqNullSafe(TRUTH(ENTITY_ID)))
        .select(
            *KEYS,
            ER(ENTITY_ID).alias("er_entity_id"),
            TRUTH(ENTITY_ID).alias("truth_entity_id"),
        ),
        "mismatches",
    )
    hot_keys = find_hot_keys_across_columns(pairs, ["er_entity_id", "truth_entity_id"])
    for side in ("er", "truth"):
        id_col = f"{side}_entity_id"
        unmerged_id = F.when(F.col("cyclic").isNull(), F.col(id_col))
        survivor = unmerged_id.otherwise(F.col("surviving_entity_id")).alias(
            f"{side}_survivor"
        )
        resolved = lookup(pairs, survivors, {id_col: "entity_id"}, crowds=hot_keys)
        pairs = resolved.select(*pairs.columns, survivor)

    er_survivor = F.col("er_survivor")
    truth_survivor = F.col("truth_survivor")
    cause = (
        F.when(
            F.col("er_entity_id").isNull() | F.col("truth_entity_id").isNull(),
            "absent_id",
        )
        .when(er_survivor.isNull() | truth_survivor.isNull(), "merge_cycle")
        .when(er_survivor == truth_survivor, "merged")
        .otherwise("different_entity")
    )
    return pairs.withColumn("cause", cause)


def surviving_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every retired entity id to the surviving id of its merge chain."""
    return resolve_merges(read_table(spark, data_dir, MERGE_TABLE))


def entity_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish entity id mismatches caused by later merges from real disagreements."""
    paired = pair_up(*read_er_and_truth(spark, data_dir))
    return explain_entity_mismatches(paired, surviving_entity_ids(spark, data_dir))
