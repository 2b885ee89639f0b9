"""Error triage: find the slices with the most errors and sample pairs for manual review."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.functions.confusion import is_error
from pairgauge.functions.values import is_blank, utc_week
from pairgauge.operators.fingerprints import concat_as_text
from pairgauge.operators.joins import lookup
from pairgauge.operators.ranking import top_n_per_group, top_n_rows
from pairgauge.operators.sides import ER
from pairgauge.plans.pairs import filter_common_pairs, pair_up, read_audit_inputs
from pairgauge.schema import ERROR_CLASS, KEYS, ROW_ID, SOURCE_KEY
from pairgauge.sources.storage import materialize, materialize_with_metrics

MAX_SLICE_DIMENSIONS = 3


def slice_dimensions() -> dict[str, Column]:
    """Return the dimensions used to slice pairs, derived from the matcher's row."""
    return {
        "feed": F.col("feed"),
        "state": ER("source_state"),
        "week": utc_week("scored_at"),
        "has_middle": ~is_blank(ER("source_middle_name")),
        "has_postal": ~is_blank(ER("source_postal_code")),
    }


def find_worst_slices(paired: DataFrame, limit: int = 50) -> DataFrame:
    """Return the slices of up to three dimensions with the most errors above the overall rate.

    Pairs are aggregated once by all dimensions, and the slices are rolled up from those counts.
    """
    dimensions = slice_dimensions()
    base_counts, totals = materialize_with_metrics(
        filter_common_pairs(paired)
        .groupBy(
            *(value.cast("string").alias(name) for name, value in dimensions.items())
        )
        .agg(F.count("*").alias("pairs"), F.count_if(is_error()).alias("errors")),
        "traits",
        pairs=F.sum("pairs"),
        errors=F.sum("errors"),
    )
    terms = {name: F.concat(F.lit(f"{name}="), name) for name in dimensions}
    grouping_sets = [
        F.array(*combination)
        for size in range(1, MAX_SLICE_DIMENSIONS + 1)
        for combination in combinations(terms.values(), size)
    ]
    pairs, errors = (F.col(name).cast("decimal(18, 0)") for name in ("pairs", "errors"))
    total_pairs = totals["pairs"] or 0
    total_errors = totals["errors"] or 0
    slices = (
        base_counts.select(
            "pairs", "errors", F.explode(F.array(*grouping_sets)).alias("terms")
        )
        .where(F.forall("terms", lambda term: term.isNotNull()))
        .groupBy("terms")
        .agg(F.sum("pairs").alias("pairs"), F.sum("errors").alias("errors"))
        .withColumn("slice_name", F.array_join("terms", ","))
        # Scaling by the total pair count makes the excess an integer, so ties and zeros are exact.
        .withColumn("scaled_excess", errors * total_pairs - pairs * total_errors)
        .where(F.col("scaled_excess") > 0)
    )
    order_by = [F.desc("scaled_excess"), F.asc("slice_name")]
    return top_n_rows(slices, order_by, limit, "slice_rank").select(
        "slice_rank",
        "slice_name",
        "pairs",
        "errors",
        (F.col("errors") / F.col("pairs")).alias("error_rate"),
        F.try_divide(F.col("scaled_excess").cast("double"), F.lit(total_pairs)).alias(
            "excess"
        ),
    )


def stratified_sample(paired: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Sample matcher pairs deterministically per feed and error class, with sampling weights.

    Pairs are selected in key hash order, so a sampled pair stays in the sample until a new pair
    displaces it. ``paired`` must include the pairs that are missing from the ground truth.
    """
    strata_cols = ["feed", ERROR_CLASS]
    candidates = paired.where(ER(ROW_ID).isNotNull()).select(
        *KEYS, *strata_cols, *ER.plain("er_score")
    )
    pairs = materialize(candidates, "strata")
    strata_sizes = pairs.groupBy(*strata_cols).agg(F.count("*").alias("stratum_pairs"))
    sample = top_n_per_group(
        pairs,
        strata_cols,
        [F.md5(concat_as_text(KEYS)), SOURCE_KEY],
        per_stratum,
        "draw",
    )
    weight = F.col("stratum_pairs") / F.least("stratum_pairs", F.lit(per_stratum))
    return lookup(sample, strata_sizes, strata_cols).withColumn("weight", weight)


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 50 slices by feed, state, week and missing fields with the most excess errors."""
    return find_worst_slices(pair_up(*read_audit_inputs(spark, data_dir)))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25 pairs per feed and error class for manual review."""
    return stratified_sample(pair_up(*read_audit_inputs(spark, data_dir), how="left"))
