"""Ingest matcher output delivered as text files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.schema import LINE_TABLE, PAIR_COLUMNS, PAIR_TYPES
from pairgauge.sources.batches import BatchLog
from pairgauge.sources.lines import OK, read_csv_lines, read_json_lines
from pairgauge.sources.storage import new_scratch_path
from pairgauge.sources.tables import read_table

_READERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "csv": read_csv_lines,
    "json": read_json_lines,
}
_LOADED_TYPES = {
    "line_id": "bigint",
    "file_name": "string",
    "status": "string",
    **PAIR_TYPES,
    "raw_line": "string",
    "table": "string",
}


class DeliveryStore:
    """A typed pair table and a quarantine table, loaded from delivered lines.

    Each load is atomic: it reads its lines once and writes both tables in a single commit, as the
    ``table=pairs`` and ``table=quarantine`` partitions of a new batch. Previously loaded lines are
    skipped by id, so files can be appended to and loaded incrementally.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._loads = BatchLog(spark, path, _LOADED_TYPES, partition_by=["table"])

    def load(self, lines: DataFrame, file_format: str) -> None:
        """Load new lines from files of the given format, 'csv' or 'json'."""
        incoming = lines.where(_has_format(file_format))
        if self._loads.batches():
            loaded_ids = self.outcomes(file_format).select("line_id").hint("merge")
            incoming = incoming.join(loaded_ids, "line_id", "left_anti")
        parsed = _READERS[file_format](incoming)
        is_ok = F.col("status") == OK
        routed = parsed.withColumns(
            {
                "table": F.when(is_ok, "pairs").otherwise("quarantine"),
                "raw_line": F.when(~is_ok, F.col("raw_line")),
            }
        )
        self._loads.write(routed, self._loads.next_batch())

    def pairs(self) -> DataFrame:
        """Return the valid rows with their line id and file name."""
        return self._table("pairs").select("line_id", "file_name", *PAIR_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text; ``status`` holds the reason."""
        return self._table("quarantine").select(
            "line_id", "file_name", "status", "raw_line"
        )

    def outcomes(self, file_format: str) -> DataFrame:
        """Return the status and parsed columns of every loaded line of the given format."""
        loaded = self._loads.read().where(_has_format(file_format))
        return loaded.select("line_id", "file_name", "status", *PAIR_COLUMNS)

    def _table(self, name: str) -> DataFrame:
        return self._loads.read().where(F.col("table") == name)


def _has_format(file_format: str) -> Column:
    return F.col("file_name").endswith(f".{file_format}")


def _load_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None, file_format: str
) -> DataFrame:
    store = DeliveryStore(spark, output_dir or new_scratch_path(spark, "deliveries"))
    store.load(read_table(spark, data_dir, LINE_TABLE), file_format)
    return store.outcomes(file_format)


def load_csv_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered CSV lines into a pair table and quarantine invalid lines."""
    return _load_deliveries(spark, data_dir, output_dir, "csv")


def load_json_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the delivered JSON lines into a pair table and quarantine invalid lines."""
    return _load_deliveries(spark, data_dir, output_dir, "json")
