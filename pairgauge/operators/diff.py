"""Column-by-column comparison of any two tables that share a key."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StructType,
    VariantType,
)

from pairgauge.config import ConfigError, parse_column_names
from pairgauge.functions.codes import (
    status_from_code,
    decode_mismatch_code,
    build_mismatch_code,
    missing_record_flag,
)
from pairgauge.functions.values import all_of, column
from pairgauge.operators.sides import ComparisonSide
from pairgauge.schema import MISMATCH_CODE, SIDE_FLAG, VALIDATION_STATUS

_LEFT = ComparisonSide("_left")
_RIGHT = ComparisonSide("_right")


def diff_tables(
    left: DataFrame,
    right: DataFrame,
    key_columns: str | Iterable[str],
    check_keys: bool = True,
) -> DataFrame:
    """Return one row per key in either table, with its match status and mismatched columns.

    The key must be unique in each table. An extra pass validates this first unless ``check_keys``
    is false. The join is null-safe. Columns present in both tables are compared, in the left
    table's order. Null equals null and NaN equals NaN. Left-only keys are flagged as extra and
    right-only keys as missing.
    """
    keys = parse_column_names(key_columns)
    common_columns = [name for name in left.columns if name in right.columns]
    if not keys or not set(keys) <= set(common_columns):
        raise ConfigError(f"both tables need the key columns: {', '.join(keys)}")
    if check_keys:
        _require_unique_key(left, keys, "the left table")
        _require_unique_key(right, keys, "the right table")

    joined = (
        _LEFT.tag(left)
        .withColumn("on_left_side", F.lit(True))
        .join(
            _RIGHT.tag(right).withColumn("on_right_side", F.lit(True)),
            all_of(_LEFT(key).eqNullSafe(_RIGHT(key)) for key in keys),
            "full",
        )
    )
    side_flag = missing_record_flag(
        F.col("on_left_side").isNotNull(), F.col("on_right_side").isNotNull()
    )
    mismatch_code = build_mismatch_code(
        _columns_equal(name, left.schema[name].dataType, right.schema[name].dataType)
        for name in common_columns
    )
    diff_df = joined.withColumn(
        MISMATCH_CODE,
        F.when(side_flag.isNull(), mismatch_code).otherwise("0" * len(common_columns)),
    )
    return diff_df.select(
        *(F.coalesce(_LEFT(key), _RIGHT(key)).alias(key) for key in keys),
        status_from_code(F.col(MISMATCH_CODE)).alias(VALIDATION_STATUS),
        MISMATCH_CODE,
        *decode_mismatch_code(F.col(MISMATCH_CODE), common_columns),
        side_flag.alias(SIDE_FLAG),
    )


def _require_unique_key(df: DataFrame, key_columns: Iterable[str], label: str) -> None:
    """Raise ``ConfigError`` on duplicate keys, which would make the join fan out."""
    key_counts = df.groupBy(F.struct(*map(column, key_columns)).alias("key")).count()
    if duplicate := key_counts.where(F.col("count") > 1).first():
        raise ConfigError(
            f"{label} has {duplicate['count']} rows with {duplicate.key.asDict()}"
        )


def _columns_equal(name: str, left_type: DataType, right_type: DataType) -> Column:
    """Test null-safe equality, casting mismatched types to string unless both are numeric."""
    left = _to_comparable(_LEFT(name), left_type)
    right = _to_comparable(_RIGHT(name), right_type)
    both_numeric = isinstance(left_type, NumericType) and isinstance(
        right_type, NumericType
    )
    if left_type.simpleString() != right_type.simpleString() and not both_numeric:
        left = left.cast("string")
        right = right.cast("string")
    return left.eqNullSafe(right)


def _to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps and variants, which Spark cannot compare, to comparable types."""
    if isinstance(data_type, VariantType):
        return F.to_json(value)
    if isinstance(data_type, MapType):
        normalized = F.transform_values(
            value, lambda _, item: _to_comparable(item, data_type.valueType)
        )
        return F.sort_array(F.map_entries(normalized))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _to_comparable(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = (
            _to_comparable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
