"""Probability calibration of the matcher's overall score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.functions.values import is_confirmed_match, is_finite
from pairgauge.operators.isotonic import fit_isotonic_rates
from pairgauge.operators.sides import ER
from pairgauge.plans.pairs import filter_common_pairs, pair_up, read_er_and_truth


def calibrate_scores(paired: DataFrame) -> DataFrame:
    """Estimate the probability of a 'match' verdict per distinct score by isotonic regression."""
    score_counts = (
        filter_common_pairs(paired)
        .select(*ER.plain("er_score"), is_confirmed_match().alias("confirmed"))
        .where(is_finite(F.col("er_score")) & F.col("confirmed").isNotNull())
        .groupBy("er_score")
        .agg(F.count("*").alias("pairs"), F.count_if("confirmed").alias("matches"))
    )
    return fit_isotonic_rates(
        score_counts, "er_score", "matches", "pairs", "probability"
    )


def learned_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each overall score to the probability that a human review confirms the pair."""
    return calibrate_scores(pair_up(*read_er_and_truth(spark, data_dir)))
