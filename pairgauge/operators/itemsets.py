"""Itemset support counts for every subset of a short list of boolean flags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FLAGS = 20

_FLAGS_PER_STEP = 6


def compute_subset_supports(df: DataFrame, flags: Sequence[Column]) -> DataFrame:
    """Return each co-occurring ``subset`` of flags, as a bitmask, with its row count (``support``).

    The empty subset counts all rows. A single pass counts the rows per flag combination. Those
    counts are then propagated to their subsets a few flags at a time, so nothing after the first
    aggregation grows with the input, and no aggregate has more than ``2 ** len(flags)`` rows.
    """
    if len(flags) > MAX_FLAGS:
        raise ValueError(f"at most {MAX_FLAGS} flags are supported")
    mask = sum(F.when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags))
    supports = df.groupBy(mask.alias("subset")).agg(F.count("*").alias("support"))

    subset = F.col("subset")
    dropped = F.col("dropped")
    for start_bit in range(0, len(flags), _FLAGS_PER_STEP):
        drop_masks = F.sequence(
            F.lit(0),
            F.lit((2**_FLAGS_PER_STEP - 1) << start_bit),
            F.lit(1 << start_bit),
        )
        supports = (
            supports.withColumn("dropped", F.explode(drop_masks))
            .where(subset.bitwiseAND(dropped) == dropped)
            .groupBy((subset - dropped).alias("subset"))
            .agg(F.sum("support").alias("support"))
        )
    return supports
