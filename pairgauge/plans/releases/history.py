"""A history table of pair audits, for tracking pairs across runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairgauge.plans.audit.reconcile import RECONCILED_TYPES, reconcile
from pairgauge.plans.audit.validation import new_batch_id
from pairgauge.schema import (
    ER_TABLE,
    EXCEPTION_TABLE,
    KEYS,
    MISMATCH,
    TRUTH_TABLE,
    VALIDATION_STATUS,
)
from pairgauge.sources.batches import BATCH, BatchLog
from pairgauge.sources.storage import new_scratch_path
from pairgauge.sources.tables import create_literal_table, read_tables


class AuditHistory:
    """Pair audits partitioned by batch id. A batch becomes visible once its write is committed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._batches = BatchLog(
            spark, path, {"batch_id": "string", **RECONCILED_TYPES}
        )

    def store(self, reconciled: DataFrame, batch_id: str) -> None:
        """Write an audit under ``batch_id`` (``yyyyMMddHHmmss``), replacing any with that id."""
        if not (batch_id.isascii() and batch_id.isdigit() and len(batch_id) == 14):
            raise ValueError(
                f"a batch id has 14 digits, yyyyMMddHHmmss, not {batch_id!r}"
            )
        self._batches.write(
            reconciled.withColumn("batch_id", F.lit(batch_id)), int(batch_id)
        )

    def read(self) -> DataFrame:
        """Read all batches, adding each row's ``trend`` relative to the previous batch."""
        batches = self._batches.batches()
        batch_order = create_literal_table(
            self._spark,
            [{BATCH: batch, "place": index} for index, batch in enumerate(batches)],
            {BATCH: "bigint", "place": "int"},
        )
        # A pair has at most one row per batch, which bounds the window partition size.
        pair_window = Window.partitionBy(*KEYS).orderBy("place")
        status = F.col(VALIDATION_STATUS)
        in_previous_batch = (
            F.lag("place").over(pair_window).eqNullSafe(F.col("place") - 1)
        )
        trend = (
            F.when(~in_previous_batch, "new")
            .when(F.lag(status).over(pair_window) == status, "unchanged")
            .when(status == MISMATCH, "opened")
            .otherwise("resolved")
        )
        # Safe to broadcast: the lookup table has only one row per batch.
        history_df = self._batches.read(batches).join(F.broadcast(batch_order), BATCH)
        return history_df.select("batch_id", *RECONCILED_TYPES, trend.alias("trend"))


def batch_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
    er_table: str = ER_TABLE,
) -> DataFrame:
    """Add the pair audit of a matcher table to the history, and return the full history.

    ``batch_id`` defaults to the current UTC time; pass the same id again to retry a run.
    """
    inputs = read_tables(spark, data_dir, er_table, TRUTH_TABLE, EXCEPTION_TABLE)
    history = AuditHistory(spark, output_dir or new_scratch_path(spark, "history"))
    history.store(reconcile(*inputs), batch_id or new_batch_id())
    return history.read()
