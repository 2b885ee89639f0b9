"""Pair-level audit: one uniquely keyed row per pair, which can be stored, merged and tracked.

Unlike the record audit, it joins directly on the two key columns, keeps the keys of missing pairs,
reports each of the 29 columns under its own name and compares name fields by word overlap.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.codes import (
    decode_mismatch_code,
    build_mismatch_code,
    mismatch_type,
    missing_record_flag,
    status_from_condition,
)
from pairgauge.functions.names import has_common_word
from pairgauge.functions.values import all_of, has_pair_keys
from pairgauge.operators.reshape import union_labelled
from pairgauge.operators.sides import ER, TRUTH
from pairgauge.operators.text_lines import TextColumnPacker
from pairgauge.plans.pairs import pair_up, read_audit_inputs
from pairgauge.schema import (
    MISMATCH_CODE,
    ENTITY_ID,
    ER_STATUS,
    ERROR_CLASS,
    KEY_TYPES,
    KEYS,
    NAME_COLUMNS,
    PAIR_COLUMNS,
    REVIEW,
    SIDE_FLAG,
    TEXT_VALUE_COLUMNS,
    TRUTH_STATUS,
    VALIDATION_STATUS,
    VALUE_COLUMNS,
)
from pairgauge.sources.exports import write_export
from pairgauge.sources.storage import join_path, new_scratch_path

RECONCILED_TYPES = {
    **KEY_TYPES,
    ENTITY_ID: "string",
    REVIEW: "string",
    ER_STATUS: "string",
    TRUTH_STATUS: "string",
    ERROR_CLASS: "string",
    MISMATCH_CODE: "string",
    "mismatches_columns": "string",
    "mismatch_deviation": "int",
    "mismatch_type": "string",
    VALIDATION_STATUS: "string",
}


def reconcile(
    er: DataFrame,
    truth: DataFrame,
    exceptions: DataFrame | None = None,
    rule: MatchRule = STANDARD_RULE,
) -> DataFrame:
    """Return one audit row per keyed pair on either side, comparing each side's latest row."""
    common_dtypes = dict(set(er.dtypes) & set(truth.dtypes))
    cols_to_pack = [
        name
        for name in TEXT_VALUE_COLUMNS
        if name in common_dtypes and name != ENTITY_ID
    ]
    er_packer = TextColumnPacker(er, cols_to_pack, ER)
    truth_packer = TextColumnPacker(truth, cols_to_pack, TRUTH)
    paired = pair_up(
        er_packer.fold(er), truth_packer.fold(truth), exceptions, rule, how="full"
    )
    # Only unpack values that differ. Equal ones are set to null, so they still compare as equal.
    has_both_sides = F.col(ER_STATUS).isNotNull() & F.col(TRUTH_STATUS).isNotNull()
    has_diff = has_both_sides & ~F.col(er_packer.name).eqNullSafe(
        F.col(truth_packer.name)
    )
    packed_cols = {
        name: F.when(has_diff, F.col(name))
        for name in (er_packer.name, truth_packer.name)
    }
    return select_audit_columns(
        truth_packer.unfold(er_packer.unfold(paired.withColumns(packed_cols)))
    )


def select_audit_columns(paired: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select the pair audit columns and ``extra_cols`` from rows with the ``pair_up`` schema."""
    exact_matches = {name: ER(name).eqNullSafe(TRUTH(name)) for name in VALUE_COLUMNS}
    fuzzy_matches = {
        name: exact_matches[name] | has_common_word(ER(name), TRUTH(name))
        for name in NAME_COLUMNS
    }
    column_matches = dict.fromkeys(KEYS, F.lit(True)) | exact_matches | fuzzy_matches
    is_identical = ~F.col(MISMATCH_CODE).contains("0") & all_of(
        exact_matches[name] for name in NAME_COLUMNS
    )

    missing_flag = missing_record_flag(
        F.col(ER_STATUS).isNotNull(), F.col(TRUTH_STATUS).isNotNull()
    )
    code = F.when(
        missing_flag.isNull(),
        build_mismatch_code(column_matches[name] for name in PAIR_COLUMNS),
    )
    compared = paired.withColumns(
        {
            MISMATCH_CODE: code.otherwise("0" * len(PAIR_COLUMNS)),
            SIDE_FLAG: missing_flag,
        }
    )
    return compared.select(
        *KEYS,
        F.when(F.col(SIDE_FLAG), TRUTH(ENTITY_ID))
        .otherwise(ER(ENTITY_ID))
        .alias(ENTITY_ID),
        REVIEW,
        ER_STATUS,
        TRUTH_STATUS,
        ERROR_CLASS,
        MISMATCH_CODE,
        *decode_mismatch_code(F.col(MISMATCH_CODE), PAIR_COLUMNS),
        mismatch_type(F.col(MISMATCH_CODE), F.col(SIDE_FLAG), PAIR_COLUMNS).alias(
            "mismatch_type"
        ),
        status_from_condition(is_identical).alias(VALIDATION_STATUS),
        *extra_cols,
    )


def find_null_key_rows(er: DataFrame, truth: DataFrame) -> DataFrame:
    """Return the rows excluded from the pair audit by a null join key, labelled by ``side``."""
    return union_labelled("side", {"er": er, "truth": truth}).where(~has_pair_keys())


def reconcile_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit every keyed pair, and quarantine rows with a null key in a separate table."""
    er, truth, exceptions = read_audit_inputs(spark, data_dir)
    export_dir = output_dir or new_scratch_path(spark, "reconcile")
    write_export(find_null_key_rows(er, truth), join_path(export_dir, "unkeyed"))
    return reconcile(er, truth, exceptions)
