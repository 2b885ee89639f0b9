"""Deterministic fold assignment that keeps all candidate pairs of a source in the same fold."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairgauge.schema import SOURCE_KEY

NUM_FOLDS = 4


def fold() -> Column:
    """Return a fold index below ``NUM_FOLDS`` from the first hex digit of the source key's MD5."""
    digit = F.conv(F.substring(F.md5(SOURCE_KEY), 1, 1), 16, 10).cast("int")
    return (digit * NUM_FOLDS / 16).cast("int")


def is_held_out() -> Column:
    """Return true for the holdout set: the quarter of sources used for testing, never training."""
    return fold() == 0
