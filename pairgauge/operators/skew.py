"""Detect hot keys (keys with too many rows for one task) so that operators can mitigate skew."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.pairgauge.crowdedKeyRows"

# Keys are hashed into this many slots. If a slot holds several hot keys, the whole slot is treated
# as hot, so the plan size stays bounded however many hot keys there are.
_NUM_HASH_SLOTS = 65_536
# Approximate cap on salt buckets across all hot keys, which bounds row replication from salting.
_MAX_SALT_BUCKETS = 65_536
# Expected number of sampled rows for a key that is exactly at the threshold.
_SAMPLES_AT_THRESHOLD = 50

Keys = Sequence[Column | str]


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, identified by hash or slot, with the number of salt buckets for each.

    These are estimates that only affect the execution plan, never the result. Key columns passed
    to the methods must have the same types as the columns used to detect the hot keys.
    """

    parts_by_hash: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.parts_by_hash)

    def include(self, keys: Keys) -> Column:
        """Return whether a row's key is hot; never null."""
        return _matches_hash_or_slot(keys, list(self.parts_by_hash))

    def parts(self, keys: Keys) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        num_buckets = F.lit(1)
        for count in set(self.parts_by_hash.values()):
            hashes = [
                key for key, buckets in self.parts_by_hash.items() if buckets == count
            ]
            num_buckets = F.when(_matches_hash_or_slot(keys, hashes), count).otherwise(
                num_buckets
            )
        return num_buckets


NO_HOT_KEYS = HotKeys({})


def crowd_limit(spark: SparkSession) -> int:
    """Return the session's row count threshold above which a key is considered hot."""
    return max(1, int(spark.conf.get(HOT_KEY_ROWS_SETTING, "10000")))


def find_hot_keys(df: DataFrame, keys: Keys) -> HotKeys:
    """Estimate by sampling which keys have more than ``crowd_limit`` rows.

    This triggers a job over the key columns, so pass a scan rather than the result of a shuffle.
    """
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / crowd_limit(df.sparkSession))
    sample = df.select(F.xxhash64(*keys).alias("hash")).sample(fraction, seed=0)
    return _build_skewed_keys(
        sample.groupBy("hash").agg((F.count("*") / fraction).alias("rows"))
    )


def find_hot_keys_from_counts(counts: DataFrame, keys: Keys, count_col: str) -> HotKeys:
    """Find hot keys from the precomputed per-key row counts in ``count_col``."""
    return _build_skewed_keys(
        counts.select(F.xxhash64(*keys).alias("hash"), F.col(count_col).alias("rows"))
    )


def find_hot_keys_across_columns(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Find hot keys across several columns that hold the same kind of key."""
    return find_hot_keys(df.select(F.explode(F.array(*columns)).alias("key")), ["key"])


def _matches_hash_or_slot(keys: Keys, hashes_and_slots: list[int]) -> Column:
    key_hash = F.xxhash64(*keys)
    slots = [value for value in hashes_and_slots if 0 <= value < _NUM_HASH_SLOTS]
    return key_hash.isin(hashes_and_slots) | key_hash.bitwiseAND(
        _NUM_HASH_SLOTS - 1
    ).isin(slots)


def _build_skewed_keys(key_counts: DataFrame) -> HotKeys:
    """Build ``HotKeys`` from ``hash`` and ``rows``, rounding bucket counts up to powers of two."""
    threshold = crowd_limit(key_counts.sparkSession)
    hash_or_slot = F.when(F.count("*") == 1, F.max("hash")).otherwise(F.col("slot"))
    hot_keys = (
        key_counts.where(F.col("rows") > threshold)
        .groupBy(F.col("hash").bitwiseAND(_NUM_HASH_SLOTS - 1).alias("slot"))
        .agg(hash_or_slot, F.max("rows") / threshold)
        .drop("slot")
        .collect()
    )
    scale = _MAX_SALT_BUCKETS / max(
        sum(buckets for _, buckets in hot_keys), _MAX_SALT_BUCKETS
    )
    return HotKeys(
        {key: 2 ** max(ceil(log2(buckets * scale)), 1) for key, buckets in hot_keys}
    )
