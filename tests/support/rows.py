"""Builders for small test tables. All names and addresses are fictitious."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pairgauge.schema import (
    CHANGE_TYPES,
    ER_TYPES,
    KEY_TYPES,
    KEYS,
    TABLE_TYPES,
    TRUTH_TYPES,
)

START = datetime(2025, 3, 1, tzinfo=timezone.utc)

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# A pair that the standard rule accepts, with each component score at or just above its threshold.
ACCEPTED_PAIR = {
    "source_first_name": "ada",
    "target_first_name": "ada",
    "source_last_name": "quill-marsh",
    "target_last_name": "quill",
    "source_address_line": "1 pond lane",
    "target_address_line": "1 pond ln",
    "source_city": "elmby",
    "target_city": "elmby",
    "source_middle_name": "m",
    "target_middle_name": "mae",
    "source_postal_code": "01234",
    "target_postal_code": "01234",
    "source_state": "zz",
    "target_state": "zz",
    "source_suffix": "jr",
    "target_suffix": "jr",
    "target_entity_id": "E1",
    "er_score": 0.9,
    "er_rank": 1,
    "first_name_score": 0.12,
    "last_name_score": 0.12,
    "middle_name_score": 0.02,
    "city_score": 0.08,
    "address_line_score": 0.15,
    "state_score": 0.05,
    "postal_code_score": 0.11,
    "suffix_score": 0.01,
}


def at(**offset: float) -> datetime:
    """Return ``START`` plus an offset given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def make_pair(source: str | None, target: str | None, **values: object) -> dict:
    """Build a row from ``ACCEPTED_PAIR`` with the given keys and column overrides."""
    return {**ACCEPTED_PAIR, **dict(zip(KEYS, (source, target))), **values}


def upsert(
    source: str | None, target: str | None, hours: float, **values: object
) -> dict:
    return (
        make_pair(source, target, change_type="upsert", changed_at=at(hours=hours))
        | values
    )


def delete(source: str, target: str, hours: float, **values: object) -> dict:
    keys = dict(zip(KEYS, (source, target)))
    return {**keys, "change_type": "delete", "changed_at": at(hours=hours), **values}


def make_arrow_table(rows: Iterable[Mapping], types: Mapping[str, str]) -> pa.Table:
    """Build an Arrow table. Row and change IDs default to the 1-based position, other columns to null."""
    rows_with_ids = [
        {"row_id": i, "change_id": i, **row} for i, row in enumerate(rows, 1)
    ]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in types.items()])
    return pa.Table.from_pylist(rows_with_ids, schema)


def make_dataframe(rows: Iterable[Mapping | tuple], **types: str) -> DataFrame:
    """Build a DataFrame from dicts, or from tuples in column order."""
    records = (
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    )
    return SparkSession.active().createDataFrame(make_arrow_table(records, types))


def er_table(*rows: Mapping) -> DataFrame:
    return make_dataframe(rows, **ER_TYPES)


def truth_table(*rows: Mapping) -> DataFrame:
    return make_dataframe(rows, **TRUTH_TYPES)


def make_change_table(*rows: Mapping) -> DataFrame:
    return make_dataframe(rows, **CHANGE_TYPES)


def exception_table(*pairs: tuple[str | None, str | None]) -> DataFrame:
    return make_dataframe(pairs, **KEY_TYPES)


def append_rows(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a table in ``data_dir`` as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a hidden file, which running streams ignore, so they never read a partial file.
    pq.write_table(
        make_arrow_table(rows, TABLE_TYPES[table_name]), table_dir / ".arriving"
    )
    (table_dir / ".arriving").rename(table_dir / f"part-{part_number}.parquet")
