"""Column profiling of both inputs, to surface likely causes of mismatches."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.functions.values import is_finite
from pairgauge.operators.reshape import unpivot_cells, union_labelled
from pairgauge.plans.pairs import read_er_and_truth
from pairgauge.schema import PAIR_COLUMNS, PAIR_TYPES
from pairgauge.sources.tables import create_literal_table

_GROUP_KEY_TYPES = {"side": "string", "column_name": "string"}


def profile_columns(er: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute null, empty, NaN and exact distinct counts and ranges per side and pair column.

    Each table is scanned once. Pre-aggregating by value collapses frequent values before the
    shuffle, and all statistics are then computed in a second, small aggregation.
    """
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    cells = {
        name: (
            {"text": F.col(name), "number": null_double}
            if dtype == "string"
            else {"text": null_string, "number": F.col(name).cast("double")}
        )
        for name, dtype in PAIR_TYPES.items()
    }
    sides = {"er": er, "truth": truth}
    value_counts = (
        union_labelled("side", sides)
        .select("side", unpivot_cells("column_name", cells))
        .groupBy(*_GROUP_KEY_TYPES, "text", "number")
        .agg(F.count("*").alias("rows"))
    )

    text = F.col("text")
    number = F.col("number")
    row_count = F.col("rows")
    is_null = text.isNull() & number.isNull()
    counts = {
        "total_rows": F.sum(row_count),
        "null_values": F.sum(F.when(is_null, row_count)),
        "empty_values": F.sum(F.when(text == "", row_count)),
        "nan_values": F.sum(F.when(F.isnan(number), row_count)),
        "distinct_values": F.count_if(~is_null),
    }
    profile = value_counts.groupBy(*_GROUP_KEY_TYPES).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.max(F.length(text)).alias("max_length"),
        F.min(F.when(is_finite(number), number)).alias("min_value"),
        F.max(F.when(is_finite(number), number)).alias("max_value"),
    )
    groups = [
        dict(zip(_GROUP_KEY_TYPES, group)) for group in product(sides, PAIR_COLUMNS)
    ]
    all_groups = create_literal_table(er.sparkSession, groups, _GROUP_KEY_TYPES)
    return all_groups.join(profile, list(_GROUP_KEY_TYPES), "left").fillna(
        0, list(counts)
    )


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every pair column of the matcher's output and of the truth."""
    return profile_columns(*read_er_and_truth(spark, data_dir))
