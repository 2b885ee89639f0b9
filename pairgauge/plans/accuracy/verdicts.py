"""Agreement between rule-based match statuses and human review labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.functions.values import is_confirmed_match
from pairgauge.operators.reshape import unpivot_cells
from pairgauge.plans.pairs import filter_common_pairs, pair_up, read_audit_inputs
from pairgauge.schema import ER_STATUS, MATCHED, TRUTH_STATUS


def verdict_agreement(paired: DataFrame) -> DataFrame:
    """Compute each side's contingency table, agreement and Cohen's kappa against review labels."""
    confirmed = F.col("confirmed")
    contingency_tables = {}
    for status_col in (ER_STATUS, TRUTH_STATUS):
        matched = F.col(status_col) == MATCHED
        contingency_tables[status_col] = {
            "both_yes": F.count_if(matched & confirmed),
            "both_no": F.count_if(~matched & ~confirmed),
            "status_only": F.count_if(matched & ~confirmed),
            "review_only": F.count_if(~matched & confirmed),
            "no_verdict": F.count_if(confirmed.isNull()),
        }
    labelled = filter_common_pairs(paired).withColumn("confirmed", is_confirmed_match())
    counts = labelled.select(unpivot_cells("status_name", contingency_tables))

    tp, tn, fp, fn = (
        F.col(name).cast("double")
        for name in ("both_yes", "both_no", "status_only", "review_only")
    )
    # Compute kappa from raw counts so the denominator is exactly zero when chance agreement is 1.
    kappa_numerator = 2 * (tp * tn - fp * fn)
    kappa_denominator = (tp + fp) * (tn + fp) + (tp + fn) * (tn + fn)
    return counts.withColumns(
        {
            "agreement": F.try_divide(tp + tn, tp + tn + fp + fn),
            "kappa": F.try_divide(kappa_numerator, kappa_denominator),
        }
    )


def human_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the matcher and ground truth statuses with human review labels."""
    return verdict_agreement(pair_up(*read_audit_inputs(spark, data_dir)))
