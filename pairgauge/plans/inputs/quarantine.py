"""Quarantine input rows whose invalid keys, rank or scores would silently distort an audit."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.functions.values import (
    any_of,
    null_as_false,
    is_blank,
    concat_names_where,
)
from pairgauge.operators.reshape import union_labelled
from pairgauge.plans.pairs import read_er_and_truth
from pairgauge.schema import ENTITY_ID, KEYS, PAIR_TYPES, REVIEW, ROW_ID, SCORES
from pairgauge.sources.exports import replace_table
from pairgauge.sources.storage import join_path, new_scratch_path
from pairgauge.sources.tables import require_types


@dataclass(frozen=True)
class ValidatedInputs:
    """Persisted validation results. Every input row is in exactly one of these tables."""

    clean_er: DataFrame
    clean_truth: DataFrame
    quarantine: DataFrame


def row_quality_checks() -> dict[str, Column]:
    """Return the failure conditions for a pair row, keyed by quarantine reason."""
    keys = [F.col(key) for key in KEYS]
    return {
        "no_key": any_of(map(is_blank, keys)),
        "padded_key": any_of(key.startswith(" ") | key.endswith(" ") for key in keys),
        "no_entity": is_blank(F.col(ENTITY_ID)),
        "bad_rank": F.col("er_rank").isNull() | (F.col("er_rank") < 1),
        "no_score": F.col("er_score").isNull(),
        # Spark orders NaN above 1, so it is flagged; a null score evaluates to null.
        "bad_score": any_of(~F.col(score).between(0, 1) for score in SCORES),
    }


def validate_inputs(er: DataFrame, truth: DataFrame, path: str) -> ValidatedInputs:
    """Validate both schemas, then write the clean and quarantine tables under ``path``.

    Quarantined rows retain all columns and appear once per row id, with ``side`` and ``reasons``.
    """
    required_types = {ROW_ID: "bigint", **PAIR_TYPES}
    require_types(er, required_types, "the matcher's output")
    require_types(truth, required_types | {REVIEW: "string"}, "the truth")

    checks = row_quality_checks()
    is_invalid = null_as_false(any_of(checks.values()))
    invalid = (
        union_labelled("side", {"er": er, "truth": truth}).where(is_invalid).distinct()
    )
    return ValidatedInputs(
        clean_er=replace_table(er.where(~is_invalid), join_path(path, "clean_er")),
        clean_truth=replace_table(
            truth.where(~is_invalid), join_path(path, "clean_truth")
        ),
        quarantine=replace_table(
            invalid.withColumn("reasons", concat_names_where(checks)),
            join_path(path, "quarantine"),
        ),
    )


def input_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate both inputs and return the quarantined rows with their failure reasons."""
    path = output_dir or new_scratch_path(spark, "screening")
    validated = validate_inputs(*read_er_and_truth(spark, data_dir), path)
    return validated.quarantine.select("side", ROW_ID, *KEYS, "reasons")
