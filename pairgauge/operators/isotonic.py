"""Exact isotonic regression on binomial counts, using parallel pool adjacent violators (PAVA).

The fit does not depend on the order in which adjacent pools are merged. Each slice of the sorted
points is pooled independently, followed by progressively wider runs of slices. The remaining pools
have strictly increasing rates, and n trials allow only O(n**(2/3)) such fractions, so the later
stages process little data.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairgauge.operators.ordered import SLICE_ID, sort_into_slices
from pairgauge.operators.reshape import union_all
from pairgauge.operators.tasks import sent_with_the_task

_POOL_SCHEMA = "start double, first_slice int, last_slice int, hits long, trials long"


def fit_isotonic_rates(
    points: DataFrame,
    x_column: str,
    hits_column: str,
    trials_column: str,
    output_column: str,
    fan_in: int = 64,
) -> DataFrame:
    """Add ``output_column``: the least-squares fit of hits / trials, non-decreasing in ``x_column``.

    ``points`` must have one row per finite x value, each with at least one trial. ``fan_in`` is the
    number of adjacent runs merged by each task.
    """
    sliced = sort_into_slices(points, [x_column])
    pools = sliced.select(
        F.col(x_column).alias("start"),
        F.col(SLICE_ID).alias("first_slice"),
        F.col(SLICE_ID).alias("last_slice"),
        F.col(hits_column).alias("hits"),
        F.col(trials_column).alias("trials"),
    )
    last_slice = sliced.agg(F.max(SLICE_ID)).first()[0] or 0
    widths = [1]
    while widths[-1] <= last_slice:
        widths.append(widths[-1] * fan_in)
    for width in widths:
        runs = pools.withColumn("run", F.floor(F.col("first_slice") / width)).groupBy(
            "run"
        )
        pools = runs.applyInPandas(_pool_adjacent_violators, _POOL_SCHEMA)

    # Replicate each pool to the slices it covers, where it sorts just before its points.
    rates = pools.select(
        F.explode(F.sequence("first_slice", "last_slice")).alias(SLICE_ID),
        F.col("start").alias(x_column),
        (F.col("hits") / F.col("trials")).alias(output_column),
    )
    forward_fill_window = (
        Window.partitionBy(SLICE_ID)
        .orderBy(x_column, F.col(output_column).isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([sliced, rates])
        .withColumn(
            output_column,
            F.last(output_column, ignorenulls=True).over(forward_fill_window),
        )
        .where(F.col(trials_column).isNotNull())
        .drop(SLICE_ID)
    )


@sent_with_the_task
def _pool_adjacent_violators(pools: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent pools until their rates strictly increase, using exact integer arithmetic."""
    columns = ["start", "first_slice", "last_slice", "hits", "trials"]
    stack: list[tuple] = []
    sorted_pools = pools.sort_values("start")[columns].itertuples(
        index=False, name=None
    )
    for start, first_slice, last_slice, hits, trials in sorted_pools:
        while stack and stack[-1][3] * trials >= hits * stack[-1][4]:
            start, first_slice, _, previous_hits, previous_trials = stack.pop()
            hits = hits + previous_hits
            trials = trials + previous_trials
        stack.append((start, first_slice, last_slice, hits, trials))
    return pd.DataFrame(stack, columns=columns)
