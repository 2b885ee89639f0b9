"""Ground truth coverage of the matcher's output, which shows how representative metrics are."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.functions.confusion import is_error
from pairgauge.operators.sides import ER
from pairgauge.plans.pairs import pair_up, read_audit_inputs
from pairgauge.schema import ER_STATUS, ERROR_CLASS


def measure_coverage(paired: DataFrame) -> DataFrame:
    """Compute review coverage and estimated unreviewed errors per feed, status and score band.

    ``score_band`` is the score's first decimal digit (1.0 falls in band 9), or null outside [0, 1].
    ``unseen_errors`` assumes that reviewed and unreviewed pairs in a stratum share an error rate.
    ``paired`` must include the pairs that are missing from the ground truth.
    """
    score = ER("er_score")
    score_band = F.when(
        score.between(0, 1), F.least((10 * score).cast("int"), F.lit(9))
    )
    strata = (
        paired.where(F.col(ER_STATUS).isNotNull())
        .groupBy("feed", ER_STATUS, score_band.alias("score_band"))
        .agg(
            F.count("*").alias("pairs"),
            F.count(ERROR_CLASS).alias("reviewed"),
            F.count_if(is_error()).alias("errors"),
        )
    )
    num_pairs = F.col("pairs")
    num_reviewed = F.col("reviewed")
    error_rate = F.try_divide("errors", num_reviewed)
    return strata.withColumns(
        {
            "coverage": num_reviewed / num_pairs,
            "error_rate": error_rate,
            "unseen_errors": (num_pairs - num_reviewed) * error_rate,
        }
    )


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where ground truth coverage is low and more reviews would find the most errors."""
    return measure_coverage(pair_up(*read_audit_inputs(spark, data_dir), how="left"))
