"""Joins for tables with skewed join keys.

Known hot keys are salted. Any remaining skew is left to adaptive query execution (AQE), which only
splits skewed partitions in inner or one-sided joins whose inputs both come directly from a shuffle,
so these operators preserve that plan shape. None of them forces a broadcast: Spark broadcasts when
one side is small enough, and shuffles otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairgauge.functions.values import all_of
from pairgauge.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys

# Shared join key names, or a mapping from left column names to lookup table column names.
JoinKeys = Sequence[str] | Mapping[str, str]

_SALT_COLUMN = "_salt"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    crowds: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join ``df``, which may be skewed, to ``lookup_df``, which has few rows per key.

    The join is null-safe. The result has the columns of ``df`` and the non-key columns of
    ``lookup_df``. The hot keys in ``crowds`` are salted, with their lookup rows replicated per salt.
    """
    key_map = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    if crowds:
        # Salting by partition ID spreads even identical rows and is stable across task retries.
        df = df.withColumn(
            _SALT_COLUMN, F.spark_partition_id() % crowds.parts(list(key_map))
        )
        salts = F.sequence(F.lit(0), crowds.parts(list(key_map.values())) - 1)
        lookup_df = lookup_df.withColumn(_SALT_COLUMN, F.explode(salts))
        key_map[_SALT_COLUMN] = _SALT_COLUMN

    aliases = {name: f"_key_{name}" for name in key_map.values()}
    # Null-safe keys also stop Spark from reusing the lookup table's existing partitioning. Reusing
    # it would skip that side's shuffle and prevent AQE from splitting the other side's hot keys.
    condition = all_of(
        F.col(left).eqNullSafe(F.col(aliases[right])) for left, right in key_map.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        _SALT_COLUMN, *aliases.values()
    )


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Detect hot keys and run ``lookup`` with them salted. ``df`` should be cheap to rescan."""
    return lookup(df, lookup_df, on, how, find_hot_keys(df, list(on)))


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], crowds: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Return rows whose key is not in ``other``, keeping duplicates. Both sides may be skewed."""
    return lookup(df, other.select(*keys).distinct(), keys, "left_anti", crowds)


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], crowds: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Return rows whose key is in ``other``, keeping duplicates. Both sides may be skewed."""
    return lookup(df, other.select(*keys).distinct(), keys, "left_semi", crowds)


def find_duplicate_key_rows(
    df: DataFrame, keys: Sequence[str], crowds: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Return all rows whose key occurs more than once."""
    duplicate_keys = (
        df.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > 1)
    )
    return lookup(df, duplicate_keys, keys, "left_semi", crowds)
