import pytest
from pyspark.sql import functions as F

from pairgauge.operators.joins import (
    anti_join,
    lookup,
    semi_join,
    find_duplicate_key_rows,
)
from pairgauge.operators.ranking import get_latest_rows
from pairgauge.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    find_hot_keys_from_counts,
    find_hot_keys,
)
from tests.support.compare import assert_same_table, to_sorted_tuples
from tests.support.plans import get_final_plan, measure_largest_task_share
from tests.support.rows import make_dataframe


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(60_000, numPartitions=16).select("id", key.alias("key"))


def test_joins_are_null_safe_and_preserve_duplicates():
    df = make_dataframe([("a",), ("a",), ("",), (None,)], key="string")
    lookup_df = make_dataframe([("a", 1), (None, 2)], key="string", value="int")
    assert to_sorted_tuples(lookup(df, lookup_df, ["key"])) == [
        (None, 2),
        ("", None),
        ("a", 1),
        ("a", 1),
    ]
    assert to_sorted_tuples(semi_join(df, lookup_df.union(lookup_df), ["key"])) == [
        (None,),
        ("a",),
        ("a",),
    ]
    assert to_sorted_tuples(anti_join(df, lookup_df, ["key"])) == [("",)]
    assert to_sorted_tuples(find_duplicate_key_rows(df, ["key"])) == [("a",), ("a",)]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_lookup_splits_hot_key_when_table_is_partitioned_by_join_key(skewed, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert measure_largest_task_share(joined_df) < 0.2


def test_latest_rows_are_reduced_before_shuffle(skewed):
    latest_df = get_latest_rows(skewed, ["key"], ["id"])
    assert to_sorted_tuples(latest_df.where("key = 'hot'")) == [(59_997, "hot")]
    assert "Partial" in get_final_plan(latest_df).partition("Exchange")[2]


def test_only_keys_above_threshold_are_hot(skewed, configure):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert to_sorted_tuples(
        skewed.where(hot_keys.include(["key"])).select("key").distinct()
    ) == [("hot",)]
    configure({HOT_KEY_ROWS_SETTING: 50_000})
    assert not find_hot_keys(skewed, ["key"])


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_distributes_hot_key_without_changing_results(skewed, configure, how):
    configure({HOT_KEY_ROWS_SETTING: 1_000})
    df = skewed.withColumn("key", F.when(F.col("id") % 3 < 2, F.col("key")))
    lookup_df = make_dataframe(
        [("hot", 1), ("hot", 2), ("4", 3), ("absent", 4)], key="string", value="int"
    )
    salted_df = lookup(df, lookup_df, ["key"], how, find_hot_keys(df, ["key"]))
    assert_same_table(salted_df, lookup(df, lookup_df, ["key"], how))
    assert measure_largest_task_share(salted_df) < 0.4


def test_splits_any_number_of_hot_keys(spark):
    counts_df = spark.range(12_000).withColumn("rows", 20_000 + F.col("id"))
    hot_keys = find_hot_keys_from_counts(counts_df, ["id"], "rows")
    assert counts_df.agg(F.min(hot_keys.parts(["id"]))).first()[0] > 1
