"""Helpers to union, unpivot and roll up DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def unpivot_cells(
    label_column: str, cells: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build a generator for ``select`` that emits one row per label in ``cells``, with its columns."""
    structs = (
        F.struct(
            F.lit(name).alias(label_column),
            *(value.alias(key) for key, value in values.items())
        )
        for name, values in cells.items()
    )
    return F.inline(F.array(*structs))


def add_missing_labels(
    summary: DataFrame,
    label_column: str,
    labels: Iterable[str],
    count_columns: Sequence[str],
) -> DataFrame:
    """Return the summary rows for ``labels``, adding zero-count rows for any that are missing."""
    single_row = summary.sparkSession.range(1, numPartitions=1)
    expected_labels = single_row.select(
        F.explode(F.lit(list(labels))).alias(label_column)
    )
    return expected_labels.join(summary, label_column, "left").fillna(
        0, list(count_columns)
    )


def with_rollup_totals(counts: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate counts over every subset of ``dimensions``, naming the grouping set in ``level``.

    The level is the grouped dimension names joined by '_', or 'all' for the grand total, which is
    present even if ``counts`` is empty. All non-dimension columns are summed.
    """
    measures = [name for name in counts.columns if name not in dimensions]
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    grouping_set = F.concat_ws(
        "_", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    level = F.when(grouping_set == "", "all").otherwise(grouping_set).alias("level")
    default_total = counts.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("level")
    )
    levels = union_all([counts.cube(*dimensions).agg(level, *sums), default_total])
    return levels.groupBy("level", *dimensions).agg(*sums)


def fill_blank_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace nulls and empty strings with 'null' in the given string columns (all by default)."""
    return df.replace("", "null", columns).fillna("null", columns)
