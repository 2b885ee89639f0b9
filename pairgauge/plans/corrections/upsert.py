"""A persisted copy of the truth table that corrections are upserted into."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.operators.joins import anti_join
from pairgauge.plans.corrections.changes import (
    CHANGE_ORDER,
    CHANGE_ORDER_TYPES,
    is_upsert,
    is_valid_change,
    get_latest_changes,
)
from pairgauge.plans.pairs import get_latest_pair_rows
from pairgauge.schema import (
    CHANGE_TABLE,
    CHANGE_TYPES,
    KEYS,
    PAIR_COLUMNS,
    PAIR_TYPES,
    REVIEW,
    TRUTH_TABLE,
)
from pairgauge.sources.batches import BATCH, BatchLog, UpsertTable
from pairgauge.sources.storage import join_path, new_scratch_path
from pairgauge.sources.tables import read_table

_STORED_TYPES = {
    **PAIR_TYPES,
    REVIEW: "string",
    **CHANGE_ORDER_TYPES,
    "was_reviewed": "boolean",
    "present": "boolean",
}


class TruthStore:
    """A truth table with one row per pair, plus a quarantine table for invalid changes.

    Rows are versioned by change timestamp, and deletes leave a tombstone. A late or duplicate
    change is therefore superseded by the newer version without a lookup.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = UpsertTable(
            spark, join_path(path, "truth"), _STORED_TYPES, KEYS, CHANGE_ORDER
        )
        self._quarantine = BatchLog(spark, join_path(path, "quarantine"), CHANGE_TYPES)

    def initialize(self, truth: DataFrame) -> None:
        """Seed the store with the latest row of each keyed pair, unless already initialized."""
        flags = {"was_reviewed": F.lit(True), "present": F.lit(True)}
        self._rows.initialize(get_latest_pair_rows(truth).withColumns(flags))

    def apply(self, changes: DataFrame) -> None:
        """Upsert a full or partial change log and quarantine its invalid changes."""
        invalid = changes.where(~is_valid_change()).distinct()
        new_invalid = anti_join(invalid, self._quarantine.read(), ["change_id"])
        self._quarantine.write(new_invalid, self._quarantine.next_batch())

        existing = self._rows.read(only=changes).select(*KEYS, "was_reviewed")
        updates = get_latest_changes(changes).join(existing, list(KEYS), "left")
        updates = updates.withColumn("present", is_upsert())
        self._rows.upsert(
            updates.fillna(False, ["was_reviewed"]), self._rows.upserts.next_batch()
        )

    def read(self) -> DataFrame:
        """Return the corrected truth with each pair's ``origin`` and latest change id."""
        origin = (
            F.when(F.col("change_id").isNull(), "kept")
            .when(F.col("was_reviewed"), "updated")
            .otherwise("inserted")
        )
        active_rows = self._rows.read().where("present")
        return active_rows.select(
            *PAIR_COLUMNS, REVIEW, origin.alias("origin"), "change_id"
        )

    def quarantine(self) -> DataFrame:
        """Return the changes quarantined for a missing key or an unknown change type."""
        return self._quarantine.read().drop(BATCH)


def truth_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the correction log into a persisted copy of the truth and return the result."""
    store = TruthStore(spark, output_dir or new_scratch_path(spark, "truth"))
    store.initialize(read_table(spark, data_dir, TRUTH_TABLE))
    store.apply(read_table(spark, data_dir, CHANGE_TABLE))
    return store.read()
