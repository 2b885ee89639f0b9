"""Fuzzy matching of personal names by token overlap, so that 'kirby-jones' matches 'jones'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairgauge.functions.values import null_as_false

_NON_LOWERCASE_PATTERN = "[^a-z]+"
_WORD_PATTERN = r"[\p{L}\p{M}]+"


def has_common_fragment(left: Column, right: Column) -> Column:
    """Check whether two names share a fragment when split on characters outside a-z.

    Returns false if either is null. Empty fragments count and the split is case-sensitive, so any
    two capitalised names match. The record audit uses this comparison; use ``has_common_word`` for
    mixed-case or accented text.
    """
    overlap = F.arrays_overlap(
        F.split(left, _NON_LOWERCASE_PATTERN), F.split(right, _NON_LOWERCASE_PATTERN)
    )
    return null_as_false((left == right) | overlap)


def has_common_word(left: Column, right: Column) -> Column:
    """Check whether two names share a Unicode word, ignoring case; false if either is null."""
    return null_as_false(F.arrays_overlap(tokenize_name(left), tokenize_name(right)))


def tokenize_name(name: Column) -> Column:
    """Split a name into lowercase tokens of consecutive Unicode letters."""
    return F.regexp_extract_all(F.lower(name), F.lit(_WORD_PATTERN), 0)
