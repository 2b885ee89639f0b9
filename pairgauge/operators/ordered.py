"""Running totals and previous or next values over ordered groups of any size.

A plain window processes a whole group in one task. Here ``sort_into_slices`` first range-partitions
the rows into slices of similar size, so that a large group spans many of them. Windows then run per
group and slice, and per-slice aggregates carry over values from the group's other slices. When most
groups are small, ``slice_hot_groups`` limits that overhead to the hot ones.

``group_by`` followed by ``order_by`` must match the columns used to slice the rows. The sort order
is ascending with nulls first, and must be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pairgauge.operators.joins import lookup
from pairgauge.operators.reshape import union_all
from pairgauge.operators.skew import HotKeys
from pairgauge.sources.storage import materialize

SLICE_ID = "slice_id"


def sort_into_slices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition by ``columns`` and add a ``slice_id`` that is non-decreasing in that order.

    The result is materialized because Spark may choose different boundaries on recomputation.
    """
    sliced = df.repartitionByRange(*columns).withColumn(
        SLICE_ID, F.spark_partition_id()
    )
    return materialize(sliced, "slices")


def slice_hot_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """``sort_into_slices`` for the crowded groups only; the rest stay whole, in a null slice."""
    if not hot_keys:
        return df.withColumn(SLICE_ID, F.lit(None).cast("int"))
    is_hot = hot_keys.include(group_by)
    sliced = sort_into_slices(df.where(is_hot), [*group_by, *order_by])
    return union_all([df.where(~is_hot), sliced])


def with_running_totals(
    sliced: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<measure>_before`` (sum of preceding rows) and ``<measure>_total`` within each group."""
    slice_window, row_window = _build_window_specs(group_by, order_by)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    carryover, results = {}, {}
    for name in measures:
        prior_slices_sum = f"_{name}_earlier"
        other_slices_sum = f"_{name}_elsewhere"
        carryover[prior_slices_sum] = F.sum(name).over(slice_window)
        carryover[other_slices_sum] = F.sum(name).over(
            slice_window.rowsBetween(*full_frame)
        ) - F.col(name)
        results[f"{name}_before"] = _null_safe_add(
            F.sum(name).over(row_window), F.col(prior_slices_sum)
        )
        results[f"{name}_total"] = _null_safe_add(
            F.sum(name).over(row_window.rowsBetween(*full_frame)),
            F.col(other_slices_sum),
        )

    aggregates = [F.sum(name).alias(name) for name in measures]
    return (
        _join_slice_summaries(sliced, group_by, aggregates, carryover)
        .withColumns(results)
        .drop(*carryover)
    )


def with_nearest_value(
    sliced: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
    later: bool = False,
) -> DataFrame:
    """Add ``output_column``: the group's previous non-null ``value``, or the next if ``later``."""
    slice_window, row_window = _build_window_specs(group_by, order_by, descending=later)
    boundary_agg = F.min_by if later else F.max_by
    sort_key = F.when(value.isNotNull(), F.struct(*order_by))
    aggregates = [boundary_agg(value, sort_key).alias("_outermost")]
    carryover = {"_carried": F.last("_outermost", ignorenulls=True).over(slice_window)}
    nearest = F.coalesce(
        F.last(value, ignorenulls=True).over(row_window), F.col("_carried")
    )
    return (
        _join_slice_summaries(sliced, group_by, aggregates, carryover)
        .withColumn(output_column, nearest)
        .drop(*carryover)
    )


def _build_window_specs(
    group_by: Sequence[str], order_by: Sequence[str], descending: bool = False
) -> tuple[WindowSpec, WindowSpec]:
    """Build windows over a group's preceding slices and over its preceding rows within a slice."""
    direction = F.desc if descending else F.asc
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        preceding.partitionBy(*group_by).orderBy(direction(SLICE_ID)),
        preceding.partitionBy(*group_by, SLICE_ID).orderBy(*map(direction, order_by)),
    )


def _join_slice_summaries(
    sliced: DataFrame,
    group_by: Sequence[str],
    aggregates: list[Column],
    carryover: dict[str, Column],
) -> DataFrame:
    """Join values derived from per-slice aggregates to the rows of groups spanning multiple slices."""
    summaries = (
        sliced.where(F.col(SLICE_ID).isNotNull())
        .groupBy(*group_by, SLICE_ID)
        .agg(*aggregates)
        .withColumns(
            {**carryover, "_slices": F.count("*").over(Window.partitionBy(*group_by))}
        )
        .where(F.col("_slices") > 1)
        .select(*group_by, SLICE_ID, *carryover)
    )
    # Only the first and last group of a slice can extend into another slice, so this broadcast has
    # at most two rows per shuffle partition, regardless of data size.
    return lookup(sliced, F.broadcast(summaries), [*group_by, SLICE_ID])


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
