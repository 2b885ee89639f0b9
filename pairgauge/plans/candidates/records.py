"""Extract individual source and target records from a table of pairs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairgauge.functions.values import null_as_false, has_pair_keys
from pairgauge.operators.joins import lookup
from pairgauge.operators.ranking import get_latest_rows
from pairgauge.operators.skew import find_hot_keys_across_columns
from pairgauge.schema import KEYS, ROW_ID, SOURCE_VALUE_COLUMNS
from pairgauge.sources.storage import materialize

ROLES = ("source", "target")
ATTRIBUTES = tuple(
    sorted(name.removeprefix("source_") for name in SOURCE_VALUE_COLUMNS)
)


def get_latest_records(
    pairs_df: DataFrame, role: str, *extra_columns: Column | str
) -> DataFrame:
    """Materialize the latest version of each record for ``role``, with normalized attributes.

    Rows without both pair keys are ignored. Attributes are lowercased and have spaces removed, and
    empty strings become null.
    """
    key = f"{role}_primary_key"
    columns = [f"{role}_{attribute}" for attribute in ATTRIBUTES]
    normalized = (
        F.nullif(F.replace(F.lower(name), F.lit(" ")), F.lit("")) for name in columns
    )
    latest_df = get_latest_rows(pairs_df.where(has_pair_keys()), [key], [ROW_ID])
    attribute_exprs = (expr.alias(name) for name, expr in zip(columns, normalized))
    return materialize(
        latest_df.select(key, *attribute_exprs, *extra_columns), f"{role}s"
    )


def attribute_matches(attribute: str) -> Column:
    """Check that source and target values from ``get_latest_records`` are equal and non-null."""
    return null_as_false(F.col(f"source_{attribute}") == F.col(f"target_{attribute}"))


def join_records(
    pairs_df: DataFrame, records_by_role: Mapping[str, DataFrame]
) -> DataFrame:
    """Join materialized pairs to their source and target records."""
    hot_keys = find_hot_keys_across_columns(pairs_df, KEYS)
    for role, key in zip(ROLES, KEYS):
        pairs_df = lookup(pairs_df, records_by_role[role], [key], "inner", hot_keys)
    return pairs_df
