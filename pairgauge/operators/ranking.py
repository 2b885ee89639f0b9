"""Top-N selection and deduplication by version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the ``row_number`` limit before the shuffle (up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default). Each input task therefore
    shuffles at most ``n`` rows per group, regardless of group size. Null keys form their own group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= n)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_columns`` with nulls lowest.

    The result is partitioned and sorted by the keys, so a join on them needs no further shuffle.
    """
    return top_n_per_group(
        df, keys, [F.desc(name) for name in version_columns], 1, "_age"
    ).drop("_age")


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of the whole DataFrame, numbered from 1 in ``rank_column``."""
    # The unpartitioned window runs after the limit, so it processes at most n rows.
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(
        rank_column, F.row_number().over(Window.orderBy(*order_by))
    )
