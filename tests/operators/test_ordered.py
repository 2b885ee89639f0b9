from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pairgauge.operators.ordered import (
    SLICE_ID,
    with_nearest_value,
    with_running_totals,
    slice_hot_groups,
    sort_into_slices,
)
from pairgauge.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys
from tests.support.compare import assert_same_table
from tests.support.rows import make_dataframe

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def reference_window(following=False):
    """Return an unsliced window over a group's preceding or following rows, nearest row last."""
    group_window = Window.partitionBy("group").orderBy(
        F.desc("place") if following else "place"
    )
    return group_window.rowsBetween(Window.unboundedPreceding, -1)


@pytest.fixture
def rows():
    """Return two large groups (one null-keyed) and several small ones, with fewer notes than slices."""
    rng = Random(1)
    groups = ["large"] * 300 + [None] * 150 + [rng.choice("abcxyz") for _ in range(50)]
    records = [
        (group, i or None, rng.randrange(5), f"note {i}" if i % 170 == 9 else None)
        for i, group in enumerate(groups)
    ]
    return make_dataframe(
        records, group="string", place="int", amount="bigint", note="string"
    )


@pytest.fixture(params=["all groups", "crowded groups", "no group"])
def sliced(request, rows, configure):
    if request.param == "all groups":
        return sort_into_slices(rows, ["group", "place"])
    configure(
        {HOT_KEY_ROWS_SETTING: 50 if request.param == "crowded groups" else 10_000}
    )
    return slice_hot_groups(rows, ["group"], ["place"], find_hot_keys(rows, ["group"]))


def test_large_group_spans_multiple_slices(rows):
    slice_sizes_df = (
        sort_into_slices(rows, ["group", "place"]).groupBy(SLICE_ID).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 100


def test_running_totals_match_reference_window(rows, sliced):
    expected_df = rows.select(
        "*",
        F.coalesce(F.sum("amount").over(reference_window()), F.lit(0)).alias(
            "amount_before"
        ),
        F.sum("amount").over(Window.partitionBy("group")).alias("amount_total"),
    )
    result_df = with_running_totals(sliced, ["group"], ["place"], ["amount"])
    assert_same_table(result_df.drop(SLICE_ID), expected_df)


@pytest.mark.parametrize("later", [False, True])
def test_nearest_value_propagates_across_all_null_slices(rows, sliced, later):
    expected_value = F.last("note", ignorenulls=True).over(reference_window(later))
    result_df = with_nearest_value(
        sliced, ["group"], ["place"], F.col("note"), "nearest", later
    )
    assert_same_table(
        result_df.drop(SLICE_ID), rows.withColumn("nearest", expected_value)
    )
