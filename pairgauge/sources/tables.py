"""Read and validate input tables, each stored as ``<name>.parquet`` (a file or a directory)."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import ConfigError
from pairgauge.functions.values import literal_struct_array
from pairgauge.schema import EXCEPTION_TABLE, TABLE_TYPES, to_ddl
from pairgauge.sources.storage import count_paths, join_path

STREAM_BATCH_SETTING = "spark.pairgauge.streamBatchBytes"
_DEFAULT_BATCH_BYTES = 32 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. Only the exception table is optional; it defaults to empty."""
    path = join_path(data_dir, f"{name}.parquet")
    if name == EXCEPTION_TABLE and not count_paths(spark, path):
        return create_literal_table(spark, [], TABLE_TYPES[name])
    return spark.read.parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def resolve_table(table: DataFrame | str) -> DataFrame:
    """Look up a table or view name in the active session, or return a DataFrame unchanged."""
    return SparkSession.active().table(table) if isinstance(table, str) else table


def register_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register tables from ``data_dir`` as temporary views with the same names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table as a file stream using its declared schema.

    ``options`` are passed to Spark's file source. Unless they limit the micro-batch size,
    ``STREAM_BATCH_SETTING`` caps it so that a backlog is processed and committed incrementally.
    """
    if "maxFilesPerTrigger" not in options:
        batch_bytes = spark.conf.get(STREAM_BATCH_SETTING, str(_DEFAULT_BATCH_BYTES))
        options.setdefault("maxBytesPerTrigger", batch_bytes)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    pattern = join_path(data_dir, f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(to_ddl(TABLE_TYPES[name]))
        .options(**options)
        .parquet(pattern)
    )


def create_literal_table(
    spark: SparkSession,
    rows: Sequence[Mapping[str, Any]],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Build a small DataFrame from literals, so that reading it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_struct_array(rows, column_types))
    )


def require_columns(df: DataFrame, columns: Iterable[str], label: str) -> None:
    """Raise ``ConfigError`` if any required column is missing. No rows are read."""
    actual_columns = {name.lower() for name in df.columns}
    if missing := [
        name for name in dict.fromkeys(columns) if name.lower() not in actual_columns
    ]:
        raise ConfigError(f"{label} lacks the columns: {', '.join(missing)}")


def require_types(df: DataFrame, expected_types: Mapping[str, str], label: str) -> None:
    """Raise ``ConfigError`` if a required column is missing or has the wrong type. No rows are read."""
    require_columns(df, expected_types, label)
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    mismatches = [
        f"{name} is {actual_types[name.lower()]}, expected {dtype}"
        for name, dtype in expected_types.items()
        if actual_types[name.lower()] != dtype
    ]
    if mismatches:
        raise ConfigError(
            f"{label} has columns of the wrong type: {'; '.join(mismatches)}"
        )
