"""Record-level comparison of matcher output against the ground truth."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import DEFAULT_CONFIG, AuditConfig
from pairgauge.functions.codes import (
    status_from_code,
    decode_mismatch_code,
    build_mismatch_code,
    mismatch_type,
    missing_record_flag,
    status_from_condition,
)
from pairgauge.functions.names import has_common_fragment, has_common_word
from pairgauge.operators.fingerprints import with_fingerprint
from pairgauge.operators.joins import lookup
from pairgauge.operators.ranking import get_latest_rows
from pairgauge.operators.reshape import union_labelled
from pairgauge.operators.sides import PLAIN, TRUTH
from pairgauge.operators.skew import find_hot_keys
from pairgauge.plans.audit.alignment import (
    DUPLICATE_COUNT,
    IS_FIRST_OF_PAIR,
    IS_FIRST_OF_TRUTH_ROW,
    align_records,
    build_composite_key,
)
from pairgauge.plans.audit.statuses import latest_er, load_er, load_truth
from pairgauge.plans.pairs import apply_exceptions, read_audit_inputs, read_er_and_truth
from pairgauge.schema import (
    MISMATCH_CODE,
    FINGERPRINT,
    COMPOSITE_KEY,
    KEYS,
    MATCH,
    MISMATCH,
    PAIR_COLUMNS,
    ROW_ID,
    SIDE_FLAG,
    SOURCE_KEY,
    VALIDATION_STATUS,
)


@dataclass(frozen=True)
class RecordComparison:
    """Compares a matcher table with a truth table using the given configuration."""

    er: DataFrame
    truth: DataFrame
    exceptions: DataFrame | None = None
    config: AuditConfig = DEFAULT_CONFIG

    def records(self, merge_copies: bool = False) -> DataFrame:
        """Return all compared, extra and missing records, with truth columns suffixed ``_truth``.

        ``validation_status`` compares fingerprints and ``mismatches_code`` compares columns. They
        can disagree: fingerprints treat null as '', while the code fuzzy-matches names. With
        ``merge_copies``, identical truth rows are deduplicated and counted in ``copies``.
        """
        return self.judged(self.aligned(merge_copies))

    def compared(self) -> DataFrame:
        """Return the records present on both sides."""
        on_both_sides = PLAIN(FINGERPRINT).isNotNull() & TRUTH(FINGERPRINT).isNotNull()
        return self.judged(self.aligned(merge_copies=False).where(on_both_sides))

    def matches(self) -> DataFrame:
        """Return the compared records whose fingerprints are equal."""
        return self.compared().where(F.col(VALIDATION_STATUS) == MATCH)

    def mismatches(self) -> DataFrame:
        """Return the compared records whose fingerprints differ."""
        return self.compared().where(F.col(VALIDATION_STATUS) == MISMATCH)

    def extra(self) -> DataFrame:
        """Return the matcher pairs whose composite key is not in the truth table."""
        config = self.config
        # If the composite key uses only pair keys, the anti join keeps or drops all of a pair's
        # rows together, so it is cheaper to deduplicate the few rows left after the join.
        loader = load_er if set(config.key_columns) <= set(KEYS) else latest_er
        er_df = loader(self.er, config.selected_columns, config.rule)
        return get_latest_rows(self._one_sided(er_df, missing=False), KEYS, [ROW_ID])

    def missing(self) -> DataFrame:
        """Return the truth rows whose composite key is not in the matcher output."""
        truth_df = load_truth(
            self.truth, None, self.config.selected_columns, self.config.rule
        )
        unmatched_df = self._one_sided(truth_df, missing=True)
        return apply_exceptions(
            unmatched_df, self.exceptions, find_hot_keys(truth_df, KEYS)
        )

    def aligned(self, merge_copies: bool) -> DataFrame:
        """Align matcher and truth records, without the validation columns that ``judged`` adds."""
        return align_records(
            self.er, self.truth, self.exceptions, self.config, merge_copies
        )

    def judged(self, aligned_df: DataFrame) -> DataFrame:
        """Add the validation status, mismatch code and side flag to aligned records."""
        config = self.config
        flag = missing_record_flag(
            PLAIN(FINGERPRINT).isNotNull(), TRUTH(FINGERPRINT).isNotNull()
        )
        fingerprints_match = PLAIN(FINGERPRINT) == TRUTH(FINGERPRINT)
        if not config.keep_null_keys:
            # Records with a null source key join spuriously, so their mismatches are meaningless.
            has_source_keys = (
                PLAIN(SOURCE_KEY).isNotNull() & TRUTH(SOURCE_KEY).isNotNull()
            )
            aligned_df = aligned_df.where(
                has_source_keys | fingerprints_match | flag.isNotNull()
            )
        return aligned_df.withColumns(
            {
                VALIDATION_STATUS: status_from_condition(fingerprints_match),
                MISMATCH_CODE: F.when(flag.isNull(), self._code).otherwise(
                    "0" * config.one_sided_digits
                ),
                SIDE_FLAG: flag,
            }
        )

    def _one_sided(self, df: DataFrame, missing: bool) -> DataFrame:
        """Anti join against only the other side's keys, which are too many to broadcast."""
        key = build_composite_key(self.config)
        left_df, right_df = (self.truth, self.er) if missing else (self.er, self.truth)
        right_keys_df = right_df.select(key).distinct().hint("merge")
        unmatched_df = lookup(
            df.select("*", key),
            right_keys_df,
            [COMPOSITE_KEY],
            "anti",
            find_hot_keys(left_df, [key]),
        )
        return unmatched_df.drop(COMPOSITE_KEY).withColumns(
            {
                VALIDATION_STATUS: F.lit(MISMATCH),
                MISMATCH_CODE: F.lit("0" * self.config.one_sided_digits),
                SIDE_FLAG: F.lit(missing),
            }
        )

    @cached_property
    def _code(self) -> Column:
        return build_mismatch_code(map(self._agrees, self.config.selected_columns))

    def _agrees(self, name: str) -> Column:
        er_col, truth_col = PLAIN(name), TRUTH(name)
        if name not in self.config.name_columns:
            return er_col.eqNullSafe(truth_col)
        if self.config.names_by_word:
            return er_col.eqNullSafe(truth_col) | has_common_word(er_col, truth_col)
        return has_common_fragment(er_col, truth_col)


def outcome_counts() -> list[Column]:
    """Return aggregates that count matching, mismatching, extra and missing records."""
    flag = F.col(SIDE_FLAG)
    status = F.col(VALIDATION_STATUS)
    outcomes = {
        "matching_records": flag.isNull() & (status == MATCH),
        "mismatching_records": flag.isNull() & (status == MISMATCH),
        "extra_records": ~flag,
        "missing_records": flag,
    }
    return [
        F.coalesce(F.sum(F.when(condition, F.col(DUPLICATE_COUNT))), F.lit(0)).alias(
            name
        )
        for name, condition in outcomes.items()
    ]


def aligned_input_counts() -> list[Column]:
    """Return aggregates that derive both input counts from the aligned records.

    The counts are null if any record lacks the first-occurrence flag.
    """
    pair_count = F.count_if(F.col(IS_FIRST_OF_PAIR) & PLAIN(FINGERPRINT).isNotNull())
    truth_count = F.sum(
        F.when(
            F.col(IS_FIRST_OF_TRUTH_ROW) & TRUTH(FINGERPRINT).isNotNull(),
            F.col(DUPLICATE_COUNT),
        )
    )
    has_flags = F.count(IS_FIRST_OF_PAIR) == F.count("*")
    return [
        F.when(has_flags, pair_count).alias("source_records"),
        F.when(has_flags, F.coalesce(truth_count, F.lit(0))).alias("target_records"),
    ]


def input_counts(comparison: RecordComparison) -> list[Column]:
    """Return scalar subqueries that count matcher pairs and truth rows, reading only the keys."""
    pairs_df = comparison.er.select(*KEYS).distinct()
    return [
        pairs_df.agg(F.count("*")).scalar().alias("source_records"),
        comparison.truth.agg(F.count("*")).scalar().alias("target_records"),
    ]


def count_stages(comparison: RecordComparison) -> DataFrame:
    """Return a single row with the record count for each input and each outcome."""
    outcomes_df = comparison.records().agg(*outcome_counts())
    return outcomes_df.select(*input_counts(comparison), "*")


def _row_ids() -> list[Column]:
    return [F.col(ROW_ID).alias("er_row_id"), TRUTH(ROW_ID).alias("truth_row_id")]


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the composite key and the MD5 of the pair columns for each matcher and truth row."""
    er, truth = read_er_and_truth(spark, data_dir)
    combined_df = union_labelled("side", {"er": er, "truth": truth})
    return with_fingerprint(combined_df, KEYS, PAIR_COLUMNS).select(
        "side", ROW_ID, COMPOSITE_KEY, FINGERPRINT
    )


def compared_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the records present on both sides, by fingerprint and column by column."""
    compared_df = RecordComparison(*read_er_and_truth(spark, data_dir)).compared()
    return compared_df.select(
        *_row_ids(), *KEYS, VALIDATION_STATUS, MISMATCH_CODE, SIDE_FLAG
    )


def mismatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatched records with the matcher and truth values side by side."""
    mismatches_df = RecordComparison(*read_er_and_truth(spark, data_dir)).mismatches()
    return mismatches_df.select(
        *_row_ids(), MISMATCH_CODE, *PAIR_COLUMNS, *map(TRUTH.name, PAIR_COLUMNS)
    )


def extra_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matcher pairs that are not in the truth table."""
    return RecordComparison(*read_er_and_truth(spark, data_dir)).extra()


def missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truth rows that are not in the matcher output."""
    return RecordComparison(*read_audit_inputs(spark, data_dir)).missing()


def mismatch_columns(
    spark: SparkSession, data_dir: str, lookup: Sequence[str] = DEFAULT_CONFIG.lookup
) -> DataFrame:
    """Return the names and percentage of mismatched columns for each record."""
    records_df = RecordComparison(*read_er_and_truth(spark, data_dir)).records()
    return records_df.select(
        *_row_ids(), MISMATCH_CODE, *decode_mismatch_code(F.col(MISMATCH_CODE), lookup)
    )


def mismatch_types(
    spark: SparkSession, data_dir: str, lookup: Sequence[str] = DEFAULT_CONFIG.lookup
) -> DataFrame:
    """Assign each record a mismatch type based on its mismatch code and side flag."""
    records_df = RecordComparison(*read_er_and_truth(spark, data_dir)).records()
    return records_df.select(
        *_row_ids(),
        MISMATCH_CODE,
        SIDE_FLAG,
        status_from_code(F.col(MISMATCH_CODE)).alias("final_status"),
        mismatch_type(F.col(MISMATCH_CODE), F.col(SIDE_FLAG), lookup).alias(
            "mismatch_type"
        ),
    )


def validation_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded, matching, mismatching, extra and missing records of an audit."""
    return count_stages(RecordComparison(*read_er_and_truth(spark, data_dir)))
