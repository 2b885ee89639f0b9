"""Plain Parquet tables with incremental batch writes that are safe to retry after an interruption.

Each table supports one writer at a time; readers see only committed batches. Files are never
overwritten, and cleanup of superseded directories is left to the storage retention policy.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.operators.joins import anti_join, lookup, semi_join
from pairgauge.operators.ranking import get_latest_rows
from pairgauge.schema import to_ddl
from pairgauge.sources.storage import create_marker, join_path, list_paths
from pairgauge.sources.tables import create_literal_table

BATCH = "batch"
INITIAL_BATCH = -(2**63)

# The number of hash partitions for a new UpsertTable, fixed for the lifetime of the table.
PARTITIONS_SETTING = "spark.pairgauge.tablePartitions"
_DEFAULT_PARTITIONS = 8

_ATTEMPT = "attempt"
_PARTITION = "key_partition"


class BatchLog:
    """A table with one ``batch=<number>/attempt=<number>`` directory per write.

    Rewriting a batch replaces it, but only once the new attempt is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._types = dict(schema)
        self._partition_by = list(partition_by)

    def write(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` as a batch with the table's schema, filling missing columns with null."""
        attempt_prefix = join_path(self._path, f"{BATCH}={batch}", f"{_ATTEMPT}=")
        previous_attempts = (
            _parse_partition_value(path, _ATTEMPT)
            for path in list_paths(self._spark, f"{attempt_prefix}*")
        )
        (
            _cast_to_schema(df, self._types)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(self._partition_by)
            .parquet(f"{attempt_prefix}{max(previous_attempts, default=-1) + 1}")
        )

    def folders(self, before: int | None = None) -> dict[int, str]:
        """Map each committed batch, in ascending order, to its latest committed attempt's path."""
        marker_glob = join_path(self._path, f"{BATCH}=*", f"{_ATTEMPT}=*", "_SUCCESS")
        committed = sorted(
            (
                _parse_partition_value(marker, BATCH),
                _parse_partition_value(marker, _ATTEMPT),
                marker.removesuffix("/_SUCCESS"),
            )
            for marker in list_paths(self._spark, marker_glob)
        )
        return {
            batch: path
            for batch, _, path in committed
            if before is None or batch < before
        }

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return list(self.folders(before))

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch number in ``batch``."""
        paths = self.folders()
        return self.scan(
            paths[batch] for batch in (paths if batches is None else batches)
        )

    def scan(self, paths: Iterable[str]) -> DataFrame:
        """Read the given attempt or partition directories of the table."""
        schema = {**self._types, BATCH: "bigint"}
        if not (input_paths := list(paths)):
            return create_literal_table(self._spark, [], schema)
        reader = self._spark.read.schema(to_ddl(schema)).option("basePath", self._path)
        return reader.parquet(*input_paths).select(*schema)


class UpsertTable:
    """A merge-on-read table with one current row per key. Upserts write only the incoming rows.

    A key's current row is the one with the highest ``version`` column values, by default the one
    from the latest batch. Rows are hash-partitioned by key, so looking up a few keys reads only
    their partitions. Every ``compact_after`` batches, the modified partitions are compacted into a
    new snapshot to limit read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Mapping[str, str],
        keys: Sequence[str],
        version: Sequence[str] = (BATCH,),
        compact_after: int = 32,
    ) -> None:
        storage_schema = {**schema, _PARTITION: "int"}
        self.snapshots = BatchLog(
            spark, join_path(path, "snapshots"), storage_schema, [_PARTITION]
        )
        self.upserts = BatchLog(
            spark, join_path(path, "upserts"), storage_schema, [_PARTITION]
        )
        self._spark = spark
        self._path = path
        self._types = dict(schema)
        self._keys = list(keys)
        self._version = version
        self._compact_after = compact_after

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless a snapshot already exists."""
        if not self.snapshots.batches():
            self.snapshots.write(self._partitioned(df), INITIAL_BATCH)

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert rows with unique keys. Batch numbers must increase; the latest may be retried."""
        self.upserts.write(self._partitioned(df), batch)
        if len(self._recent_batches(batch + 1)) >= self._compact_after:
            snapshot_paths, upsert_paths = self._partition_folders(batch + 1)
            modified_partitions = {
                _parse_partition_value(path, _PARTITION) for path in upsert_paths
            }
            compacted = self._merged(
                _filter_partition_folders(snapshot_paths, modified_partitions),
                upsert_paths,
            )
            self.snapshots.write(self._partitioned(compacted), batch)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table's state prior to batch ``before``.

        ``only`` limits the result to its keys. It is evaluated more than once, so pass a scan.
        """
        snapshot_paths, upsert_paths = self._partition_folders(before)
        if only is None or not (snapshot_paths or upsert_paths):
            return self._merged(snapshot_paths, upsert_paths)
        partition_ids = {
            partition_id
            for (partition_id,) in only.select(self._partition).distinct().collect()
        }
        df = self.snapshots.scan(
            _filter_partition_folders(snapshot_paths, partition_ids)
        )
        if not upsert_paths:
            return semi_join(df, only, self._keys).select(*self._types)
        df = df.unionByName(
            self.upserts.scan(_filter_partition_folders(upsert_paths, partition_ids))
        )
        return self._latest(semi_join(df, only, self._keys)).select(*self._types)

    def _merged(self, snapshot_paths: list[str], upsert_paths: list[str]) -> DataFrame:
        """Merge a snapshot and upserts into the current rows, without sorting the snapshot."""
        snapshot = self.snapshots.scan(snapshot_paths)
        upserts = self.upserts.scan(upsert_paths)
        if len({_parse_partition_value(path, BATCH) for path in upsert_paths}) > 1:
            upserts = self._latest(upserts)
        if not (snapshot_paths and upsert_paths):
            return (snapshot if snapshot_paths else upserts).select(*self._types)

        upsert_row = F.col("_newer")
        upsert_version = F.struct(
            *(upsert_row[name].alias(name) for name in self._version)
        )
        is_newer = upsert_row.isNotNull() & (upsert_version > F.struct(*self._version))
        joined = lookup(
            snapshot,
            upserts.select(*self._keys, F.struct("*").alias("_newer")),
            self._keys,
        )
        updated_snapshot = joined.select(
            F.when(is_newer, upsert_row)
            .otherwise(F.struct(*snapshot.columns))
            .alias("row")
        )
        inserts = anti_join(
            upserts,
            semi_join(snapshot.select(*self._keys), upserts, self._keys),
            self._keys,
        )
        return (
            updated_snapshot.select("row.*").unionByName(inserts).select(*self._types)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self._keys, self._version)

    def _partitioned(self, df: DataFrame) -> DataFrame:
        with_partition_id = _cast_to_schema(df, self._types).withColumn(
            _PARTITION, self._partition
        )
        return with_partition_id.hint("rebalance", _PARTITION)

    @cached_property
    def _partition(self) -> Column:
        """The hash partition expression. A marker file pins the partition count on first use."""
        marker_prefix = join_path(self._path, "_partitions=")
        if markers := list_paths(self._spark, f"{marker_prefix}*"):
            num_partitions = _parse_partition_value(markers[0], "_partitions")
        else:
            num_partitions = int(
                self._spark.conf.get(PARTITIONS_SETTING, str(_DEFAULT_PARTITIONS))
            )
            create_marker(self._spark, f"{marker_prefix}{num_partitions}")
        keys = (F.col(name).cast(self._types[name]) for name in self._keys)
        return F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")

    def _recent_batches(self, before: int | None) -> list[str]:
        """Return the paths of the upsert batches written after the latest snapshot."""
        snapshot_batch = max(self.snapshots.batches(before), default=INITIAL_BATCH - 1)
        return [
            path
            for batch, path in self.upserts.folders(before).items()
            if batch > snapshot_batch
        ]

    def _partition_folders(self, before: int | None) -> tuple[list[str], list[str]]:
        """Return each partition's latest snapshot path and the partition paths of later upserts."""

        def list_partition_paths(batch_paths: Iterable[str]) -> list[str]:
            patterns = (join_path(path, f"{_PARTITION}=*") for path in batch_paths)
            return [
                path
                for pattern in patterns
                for path in list_paths(self._spark, pattern)
            ]

        snapshot_paths = list_partition_paths(self.snapshots.folders(before).values())
        latest_paths = {
            _parse_partition_value(path, _PARTITION): path for path in snapshot_paths
        }
        return list(latest_paths.values()), list_partition_paths(
            self._recent_batches(before)
        )


def _cast_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    existing_columns = set(df.columns)
    exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(f"CAST({exprs[name]} AS {schema[name]}) `{name}`" for name in schema)
    )


def _parse_partition_value(path: str, name: str) -> int:
    """Parse the integer from the last ``<name>=<number>`` segment of a path."""
    return int(re.findall(f"/{name}=(-?[0-9]+)", path)[-1])


def _filter_partition_folders(paths: list[str], partition_ids: set[int]) -> list[str]:
    return [
        path
        for path in paths
        if _parse_partition_value(path, _PARTITION) in partition_ids
    ]
