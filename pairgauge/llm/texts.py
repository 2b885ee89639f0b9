"""Helpers for applying vectorised Python functions to the ``text`` column in small chunks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of times the chunk size in memory. A longer text gets its own chunk.
_CHUNK_BYTES = 1 << 19
_BYTES_PER_ROW = 64
# A task aggregates its buffered counts at this many rows, and flushes them if the buffer is still
# at least half full.
_MAX_BUFFERED_COUNTS = 500_000

# Takes a chunk's texts (never null) and any extra input columns. Returns output columns by name.
ChunkFunction = Callable[..., Mapping[str, Any]]


def valid_utf8_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def document_key() -> Column:
    """Return a join key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    # Keep the hash nullable to match the type of a materialized key. A cast would add a shuffle.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_text_metrics(
    df: DataFrame, chunk_fn: ChunkFunction, fields_ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns that ``chunk_fn`` computes for each text, as declared in ``fields_ddl``."""
    schema = StructType.fromDDL(fields_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_metrics(*columns: pa.Array) -> pa.Array:
        return pa.concat_batches(
            list(_map_chunks(chunk_fn, columns, arrow_schema))
        ).to_struct_array()

    # Spark would evaluate a deterministic UDF a second time when filtering on its result.
    metrics_udf = F.arrow_udf(compute_metrics, schema).asNondeterministic()
    metrics_col = unique_column_name(df, "measures")
    metrics_df = df.withColumn(metrics_col, metrics_udf(valid_utf8_text(), *inputs))
    return flatten_struct(metrics_df, metrics_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any columns with the same names."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


def filter_documents(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows selected by ``filter_fn``, preserving their original columns and values.

    ``filter_fn`` can read ``doc_id``, ``text`` and ``source``, and may add columns of any name.
    """
    aliases = [
        name if name.lower() in ("doc_id", "text", "source") else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return filter_fn(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def compute_partial_counts(
    df: DataFrame,
    chunk_fn: ChunkFunction,
    keys_ddl: str,
    count_cols: Sequence[str],
    *inputs: Column,
) -> DataFrame:
    """Apply ``chunk_fn`` to the texts and return map-side partial sums of ``count_cols`` per key.

    ``keys_ddl`` declares the key columns. The caller completes the aggregation with a ``groupBy``.
    """
    schema = StructType.fromDDL(
        ", ".join([keys_ddl, *(f"{name} long" for name in count_cols)])
    )
    arrow_schema = to_arrow_schema(schema)
    key_names = schema.names[: -len(count_cols)]

    def sum_by_key(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(partial_counts, arrow_schema).group_by(
            key_names, use_threads=False
        )
        sums = groups.aggregate([(name, "sum") for name in count_cols])
        return sums.rename_columns(arrow_schema.names).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for chunk_counts in _map_chunks(chunk_fn, batch.columns, arrow_schema):
                buffer.append(chunk_counts)
                if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                    buffer = sum_by_key(buffer)
                    if 2 * sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
                        yield from buffer
                        buffer = []
        yield from sum_by_key(buffer)

    return df.select(valid_utf8_text().alias("text"), *inputs).mapInArrow(
        count_partition, schema
    )


def _map_chunks(
    chunk_fn: ChunkFunction, columns: Sequence[pa.Array], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(columns[0]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES)) + 1
    ).tolist()
    for start, end in zip([0, *boundaries], [*boundaries, len(sizes)]):
        result = chunk_fn(*(column[start:end] for column in columns))
        yield pa.RecordBatch.from_pydict(dict(result), schema)
