"""Mismatch codes: one digit per compared column, 1 for a match and 0 for a mismatch.

Codes are encoded and decoded with array functions. A separate expression per column would make the
generated method for the enclosing join too large for the JVM to compile.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairgauge.schema import ENTITY_ID, MATCH, MISMATCH

# Mismatch category labels expected by report consumers. WE_PID is the entity id.
NO_MISMATCH = "NA"
ENTITY_ONLY = "Only WE_PID mismatch"
ENTITY_AND_OTHERS = "WE_PID and other column mismatch"
OTHERS_ONLY = "Other columns mismatch"
EXTRA_RECORD = "Extra Record in ER Output"
MISSING_RECORD = "Record Missing from ER Output"
UNKNOWN = "Unknown Error"


def build_mismatch_code(conditions: Iterable[Column]) -> Column:
    """Build a mismatch code from per-column match conditions."""
    digits = F.transform(
        F.array(*conditions), lambda matches: F.when(matches, "1").otherwise("0")
    )
    return F.array_join(digits, "")


def missing_record_flag(has_left: Column, has_right: Column) -> Column:
    """Return false for extra records (left only), true for missing ones (right only), else null."""
    return F.when(has_left != has_right, has_right)


def status_from_condition(is_equal: Column) -> Column:
    """Return 'Match' if the condition is true, else 'Mismatch'."""
    return F.when(is_equal, MATCH).otherwise(MISMATCH)


def status_from_code(code: Column) -> Column:
    """Return 'Mismatch' if the code contains a zero, else 'Match'; null if the code is null."""
    return F.when(code.isNotNull(), status_from_condition(~code.contains("0")))


def mismatched_columns(code: Column, lookup: Sequence[str]) -> Column:
    """Return comma-separated names of mismatched columns, ignoring digits beyond ``lookup``."""
    names = F.filter(
        F.lit(list(lookup)), lambda _, index: code.substr(index + 1, F.lit(1)) == "0"
    )
    return F.when(code.contains("0"), F.array_join(names, ",")).when(
        code.isNotNull(), ""
    )


def mismatch_percentage(code: Column, lookup: Sequence[str]) -> Column:
    """Return the percentage of ``lookup`` columns that mismatch, truncated to an integer."""
    if not lookup:
        raise ValueError("the lookup list must name at least one column")
    return (100 * _count_zeros(code.substr(1, len(lookup))) / len(lookup)).cast("int")


def mismatch_type(code: Column, missing_flag: Column, lookup: Sequence[str]) -> Column:
    """Categorize a mismatch by its code and missing-record flag; null if the code is null.

    The entity id is treated as matching if it is not in ``lookup`` or has no digit in the code.
    """
    entity_digit = (
        code.substr(lookup.index(ENTITY_ID) + 1, 1)
        if ENTITY_ID in lookup
        else F.lit("")
    )
    has_mismatch = code.contains("0")
    entity_category = F.when(_count_zeros(code) == 1, ENTITY_ONLY).otherwise(
        ENTITY_AND_OTHERS
    )
    two_sided_category = (
        F.when(~has_mismatch, NO_MISMATCH)
        .when(entity_digit == "0", entity_category)
        .when(entity_digit.isin("1", ""), OTHERS_ONLY)
    )
    one_sided_category = F.when(missing_flag, MISSING_RECORD).otherwise(EXTRA_RECORD)
    category = F.when(missing_flag.isNull(), two_sided_category).when(
        has_mismatch, one_sided_category
    )
    return F.when(code.isNotNull(), F.coalesce(category, F.lit(UNKNOWN)))


def decode_mismatch_code(code: Column, lookup: Sequence[str]) -> list[Column]:
    """Derive the ``mismatches_columns`` and ``mismatch_deviation`` columns from a mismatch code."""
    return [
        mismatched_columns(code, lookup).alias("mismatches_columns"),
        mismatch_percentage(code, lookup).alias("mismatch_deviation"),
    ]


def _count_zeros(code: Column) -> Column:
    return F.octet_length(code) - F.octet_length(F.replace(code, F.lit("0")))
