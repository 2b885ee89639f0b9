"""Per-feed confusion matrices, updated incrementally from a stream of ground truth corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.confusion import (
    COUNT_COLUMNS,
    error_class,
    classification_metrics,
)
from pairgauge.operators.reshape import union_all
from pairgauge.plans.corrections.changes import (
    CHANGE_ORDER,
    CHANGE_ORDER_TYPES,
    get_latest_changes,
)
from pairgauge.plans.pairs import pair_up, read_audit_inputs
from pairgauge.schema import (
    CHANGE_TABLE,
    ER_STATUS,
    ERROR_CLASS,
    KEY_TYPES,
    KEYS,
    TRUTH_STATUS,
)
from pairgauge.sources.batches import BATCH, INITIAL_BATCH, BatchLog, UpsertTable
from pairgauge.sources.storage import join_path, new_scratch_path
from pairgauge.sources.tables import stream_table
from pairgauge.streaming.runner import (
    AVAILABLE_NOW,
    StreamJob,
    Trigger,
    start_foreach_batch,
)

_COUNTERS = (*COUNT_COLUMNS, "unjudged")
_COUNT_TYPES = {"feed": "string", **dict.fromkeys(_COUNTERS, "bigint")}
_PAIR_TYPES = {
    **KEY_TYPES,
    "feed": "string",
    ER_STATUS: "string",
    "counted_in": "string",
    "taken_from": "string",
    **CHANGE_ORDER_TYPES,
}


def start_truth_accuracy(
    change_stream: DataFrame,
    er_df: DataFrame,
    truth_df: DataFrame,
    exceptions_df: DataFrame | None,
    output_dir: str,
    rule: MatchRule = STANDARD_RULE,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Publish each feed's counts to ``<output_dir>/counts`` after every batch of corrections.

    A state table stores each matcher pair's current counter and last applied change. Each batch
    reads only the partitions containing its pairs and reclassifies those with a newer change. The
    resulting deltas are added to the previous counts, avoiding a full recount.
    """
    spark = er_df.sparkSession
    state_table = UpsertTable(spark, join_path(output_dir, "pairs"), _PAIR_TYPES, KEYS)
    counts_log = BatchLog(spark, join_path(output_dir, "counts"), _COUNT_TYPES)
    if not counts_log.batches():
        baseline_df = pair_up(er_df, truth_df, exceptions_df, rule, how="left")
        state_table.initialize(
            baseline_df.withColumn("counted_in", _counter_name(F.col(ERROR_CLASS)))
        )
        counts_log.write(
            _apply_count_deltas(counts_log.read([]), state_table.read()), INITIAL_BATCH
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_changes_df = get_latest_changes(batch_df, exceptions_df, rule).select(
            *KEYS, TRUTH_STATUS, F.struct(*CHANGE_ORDER).alias("change")
        )
        updates_df = (
            state_table.read(before=batch_id, only=batch_df)
            .join(latest_changes_df, list(KEYS))
            .where(F.col("change") > F.struct(*CHANGE_ORDER))
            .select(
                *KEYS,
                "feed",
                ER_STATUS,
                _counter_name(error_class()).alias("counted_in"),
                F.col("counted_in").alias("taken_from"),
                "change.*",
            )
        )
        state_table.upsert(updates_df, batch_id)
        previous_counts_df = counts_log.read(counts_log.batches(before=batch_id)[-1:])
        counts_log.write(
            _apply_count_deltas(
                previous_counts_df, state_table.upserts.read([batch_id])
            ),
            batch_id,
        )

    def read_latest_counts() -> DataFrame:
        return (
            counts_log.read(counts_log.batches()[-1:])
            .drop(BATCH)
            .withColumns(classification_metrics())
        )

    return StreamJob(
        [start_foreach_batch(change_stream, process_batch, output_dir, trigger)],
        read_latest_counts,
    )


def _counter_name(error_class_col: Column) -> Column:
    return F.coalesce(F.lower(error_class_col), F.lit("unjudged"))


def _apply_count_deltas(counts_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Update per-feed counts: increment each pair's new counter and decrement its old one, if any."""
    new_counter = F.col("counted_in")
    old_counter = F.col("taken_from")
    delta_cols = (
        (
            new_counter.eqNullSafe(name).cast("long")
            - old_counter.eqNullSafe(name).cast("long")
        ).alias(name)
        for name in _COUNTERS
    )
    combined_df = union_all([counts_df, updates_df.select("feed", *delta_cols)])
    return combined_df.groupBy("feed").agg(
        *(F.sum(name).alias(name) for name in _COUNTERS)
    )


def stream_truth_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the correction log and return each feed's confusion matrix against the final ground truth."""
    return start_truth_accuracy(
        stream_table(spark, data_dir, CHANGE_TABLE),
        *read_audit_inputs(spark, data_dir),
        output_dir or new_scratch_path(spark, "stream"),
    ).finish()
