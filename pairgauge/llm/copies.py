"""Salting for rows with too many duplicates for one task, which hash partitioning cannot split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairgauge.operators.skew import find_hot_keys
from pairgauge.sources.storage import materialize


def with_copy_numbers(docs: DataFrame, content: Column, output_col: str) -> DataFrame:
    """Add ``output_col``: a unique number for each row with a hot (``doc_id``, ``content``) key.

    All other rows get null, which does not affect their hash. The numbered rows are materialized
    so that the numbers are stable across later scans and task retries.
    """
    keys = ["doc_id", content]
    unsalted_df = docs.withColumn(output_col, F.lit(None).cast("long"))
    # Check the ids first: this rules out skew in most corpora without reading the text.
    hot_keys = find_hot_keys(docs, ["doc_id"]) and find_hot_keys(docs, keys)
    if not hot_keys:
        return unsalted_df
    is_hot_key = hot_keys.include(keys)
    salted_df = docs.where(is_hot_key).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    return unsalted_df.where(~is_hot_key).union(materialize(salted_df, "copies"))
