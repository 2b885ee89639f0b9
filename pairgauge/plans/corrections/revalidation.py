"""Incrementally update a stored pair audit by revalidating only the corrected pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.confusion import error_class
from pairgauge.operators.joins import semi_join
from pairgauge.operators.sides import ER, TRUTH
from pairgauge.operators.skew import find_hot_keys
from pairgauge.plans.audit.reconcile import (
    RECONCILED_TYPES,
    select_audit_columns,
    reconcile,
)
from pairgauge.plans.corrections.changes import (
    CHANGE_ORDER,
    CHANGE_ORDER_TYPES,
    is_upsert,
    get_latest_changes,
)
from pairgauge.plans.pairs import TWO_SIDED_COLUMNS, get_current_er, read_audit_inputs
from pairgauge.schema import CHANGE_TABLE, ER_STATUS, ERROR_CLASS, KEYS, REVIEW
from pairgauge.sources.batches import UpsertTable
from pairgauge.sources.storage import materialize, new_scratch_path, scratch_scope
from pairgauge.sources.tables import read_table

_STORED_TYPES = {**RECONCILED_TYPES, **CHANGE_ORDER_TYPES, "present": "boolean"}


class IncrementalAuditStore:
    """Stores the pair audit of one matcher output and applies corrections to it in batches.

    Each batch is stored under its highest change id, so its rows and the checkpoint are committed
    atomically, and an interrupted run resumes after the last complete batch.
    Rows are versioned by event time, so a late-arriving change never overwrites a newer one.
    """

    def __init__(
        self,
        path: str,
        er: DataFrame,
        exceptions: DataFrame | None = None,
        rule: MatchRule = STANDARD_RULE,
    ) -> None:
        self._er = er
        self._exceptions = exceptions
        self._rule = rule
        self._rows = UpsertTable(
            er.sparkSession, path, _STORED_TYPES, KEYS, CHANGE_ORDER
        )

    def initialize(self, truth: DataFrame) -> None:
        """Write the initial audit, unless an earlier run has already done so."""
        initial_df = reconcile(self._er, truth, self._exceptions, self._rule)
        self._rows.initialize(initial_df.withColumn("present", F.lit(True)))

    def applied_through(self) -> int | None:
        """Return the highest applied change id, or None if no batch has been applied."""
        return max(self._rows.upserts.batches(), default=None)

    def catch_up(self, changes: DataFrame, instalments: int = 1) -> None:
        """Apply pending changes in change id order, in up to ``instalments`` similar-sized batches."""
        quantiles = [i / instalments for i in range(1, instalments + 1)]
        bounds_df = self._pending(changes).agg(
            F.percentile_approx("change_id", quantiles).alias("cuts"),
            F.max("change_id").alias("last"),
        )
        bounds, max_id = bounds_df.first()
        if max_id is None:
            return
        # Scan the matcher output once for the affected pairs of all batches.
        affected_df = semi_join(
            self._er, self._pending(changes), KEYS, find_hot_keys(self._er, KEYS)
        )
        with scratch_scope(changes.sparkSession):
            er = materialize(get_current_er(affected_df, self._rule), "touched")
            for end_id in sorted(
                {*(bound for bound in bounds if bound < max_id), max_id}
            ):
                batch_df = self._pending(changes).where(F.col("change_id") <= end_id)
                self._rows.upsert(self._audit_again(er, batch_df), end_id)

    def read(self) -> DataFrame:
        """Return the current audit; ``revalidated`` flags the pairs affected by a correction."""
        revalidated = F.col("change_id").isNotNull().alias("revalidated")
        return self._rows.read().where("present").select(*RECONCILED_TYPES, revalidated)

    def _pending(self, changes: DataFrame) -> DataFrame:
        last_applied_id = self.applied_through()
        return (
            changes
            if last_applied_id is None
            else changes.where(F.col("change_id") > last_applied_id)
        )

    def _audit_again(self, er: DataFrame, changes: DataFrame) -> DataFrame:
        """Recompute the audit rows for the changed pairs.

        Each change contains the full truth row, so the truth table is not read.
        """
        truth = get_latest_changes(changes, self._exceptions, self._rule)
        joined_df = (
            TRUTH.tag(truth, TWO_SIDED_COLUMNS)
            .join(ER.tag(er, TWO_SIDED_COLUMNS).hint("merge"), list(KEYS), "left")
            .withColumns(
                {ERROR_CLASS: error_class(), REVIEW: F.when(is_upsert(), F.col(REVIEW))}
            )
        )
        is_present = is_upsert() | F.col(ER_STATUS).isNotNull()
        return select_audit_columns(
            joined_df, *CHANGE_ORDER, is_present.alias("present")
        )


def incremental_revalidation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 3,
) -> DataFrame:
    """Store the pair audit, apply the correction log in batches and return the updated audit."""
    er, truth, exceptions = read_audit_inputs(spark, data_dir)
    store = IncrementalAuditStore(
        output_dir or new_scratch_path(spark, "revalidation"), er, exceptions
    )
    store.initialize(truth)
    store.catch_up(read_table(spark, data_dir, CHANGE_TABLE), instalments)
    return store.read()
