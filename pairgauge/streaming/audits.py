"""Streaming error classification and pair reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.confusion import error_class
from pairgauge.functions.rule import match_status
from pairgauge.functions.values import has_pair_keys
from pairgauge.operators.reshape import union_all
from pairgauge.operators.sides import ER, TRUTH, ComparisonSide
from pairgauge.plans.audit.reconcile import (
    RECONCILED_TYPES,
    select_audit_columns,
    find_null_key_rows,
)
from pairgauge.plans.pairs import (
    TWO_SIDED_COLUMNS,
    apply_exceptions,
    get_current_er,
    get_current_truth,
)
from pairgauge.schema import (
    ER_STATUS,
    ER_TABLE,
    ERROR_CLASS,
    EXCEPTION_TABLE,
    KEY_TYPES,
    KEYS,
    REVIEW,
    ROW_ID,
    TRUTH_STATUS,
    TRUTH_TABLE,
)
from pairgauge.sources.batches import UpsertTable
from pairgauge.sources.storage import (
    join_path,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from pairgauge.sources.tables import read_table, read_tables, stream_table
from pairgauge.streaming.runner import (
    AVAILABLE_NOW,
    StreamJob,
    Trigger,
    start_foreach_batch,
    start_append_sink,
)

_STATUS_TYPES = {**KEY_TYPES, TRUTH_STATUS: "string"}
_CLASSIFIED_TYPES = {
    **KEY_TYPES,
    ROW_ID: "bigint",
    "er_score": "double",
    ER_STATUS: "string",
    TRUTH_STATUS: "string",
    ERROR_CLASS: "string",
}


def start_classification(
    er_stream: DataFrame,
    truth_df: DataFrame,
    exceptions_df: DataFrame | None,
    output_dir: str,
    rule: MatchRule = STANDARD_RULE,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Classify streaming matcher rows against static ground truth, keeping the latest row per pair.

    The result table is versioned by row id, so a stale, late-arriving row cannot replace a newer one
    and the query is stateless. Ground truth statuses are persisted on the first run, and each batch
    reads only the partitions containing its pairs. Rows with a null key go to ``<output_dir>/unkeyed``.
    """
    spark = truth_df.sparkSession
    result_table = UpsertTable(
        spark, join_path(output_dir, "result"), _CLASSIFIED_TYPES, KEYS, [ROW_ID]
    )
    status_table = UpsertTable(
        spark, join_path(output_dir, "statuses"), _STATUS_TYPES, KEYS
    )
    status_table.initialize(get_current_truth(truth_df, exceptions_df, rule))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = get_current_er(batch_df, rule).select(
            *KEYS, ROW_ID, "er_score", ER_STATUS
        )
        with scratch_scope(spark):
            # Materialize the batch so its size is known. If it is small, Spark broadcasts its keys
            # and scans the status table without a shuffle.
            pairs_df = materialize(latest_df, "batch")
            joined_df = pairs_df.join(
                status_table.read(only=pairs_df), list(KEYS), "left"
            )
            result_table.upsert(
                joined_df.withColumn(ERROR_CLASS, error_class()), batch_id
            )

    queries = [
        start_foreach_batch(er_stream, process_batch, output_dir, trigger),
        start_append_sink(
            er_stream.where(~has_pair_keys()), output_dir, "unkeyed", trigger
        ),
    ]
    return StreamJob(queries, result_table.read)


def start_reconciliation(
    er_stream: DataFrame,
    truth_stream: DataFrame,
    exceptions_df: DataFrame | None,
    output_dir: str,
    rule: MatchRule = STANDARD_RULE,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Incrementally update the pair audit from the matcher and ground truth streams.

    ``<output_dir>/sides`` stores each pair's latest row from each side, so the query is stateless.
    Each batch reads, audits and writes only the pairs it contains. Rows with a null key go to
    ``<output_dir>/unkeyed``.
    """

    def pack_side(
        df: DataFrame, name: str, side: ComparisonSide, status: str, *extra_cols: str
    ) -> DataFrame:
        tagged_df = side.tag(df.where(has_pair_keys()), TWO_SIDED_COLUMNS)
        rule_status = match_status(rule, side).alias(status)
        side_struct = F.struct(
            *map(side.name, TWO_SIDED_COLUMNS), rule_status, *extra_cols
        )
        return tagged_df.select(*KEYS, side_struct.alias(name))

    combined_stream = union_all(
        [
            pack_side(er_stream, "er", ER, ER_STATUS),
            pack_side(truth_stream, "truth", TRUTH, TRUTH_STATUS, REVIEW),
        ]
    )
    spark = er_stream.sparkSession
    sides_table = UpsertTable(
        spark, join_path(output_dir, "sides"), dict(combined_stream.dtypes), KEYS
    )
    result_table = UpsertTable(
        spark, join_path(output_dir, "result"), RECONCILED_TYPES, KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions_df = batch_df.unionByName(
            sides_table.read(before=batch_id, only=batch_df)
        )
        latest_df = versions_df.groupBy(*KEYS).agg(
            F.max_by("er", f"er.{ER.name(ROW_ID)}").alias("er"),
            F.max_by("truth", f"truth.{TRUTH.name(ROW_ID)}").alias("truth"),
        )
        sides_table.upsert(latest_df, batch_id)
        pairs_df = sides_table.upserts.read([batch_id]).select(*KEYS, "er.*", "truth.*")
        pairs_df = apply_exceptions(pairs_df, exceptions_df)
        result_table.upsert(
            select_audit_columns(pairs_df.withColumn(ERROR_CLASS, error_class())),
            batch_id,
        )

    queries = [
        start_foreach_batch(combined_stream, process_batch, output_dir, trigger),
        start_append_sink(
            find_null_key_rows(er_stream, truth_stream), output_dir, "unkeyed", trigger
        ),
    ]
    return StreamJob(queries, result_table.read)


def stream_error_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the matcher output against static ground truth and return each pair's error class."""
    return start_classification(
        stream_table(spark, data_dir, ER_TABLE),
        *read_tables(spark, data_dir, TRUTH_TABLE, EXCEPTION_TABLE),
        output_dir or new_scratch_path(spark, "stream"),
    ).finish()


def stream_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream both the matcher output and the ground truth and return the pair audit."""
    return start_reconciliation(
        stream_table(spark, data_dir, ER_TABLE),
        stream_table(spark, data_dir, TRUTH_TABLE),
        read_table(spark, data_dir, EXCEPTION_TABLE),
        output_dir or new_scratch_path(spark, "stream"),
    ).finish()
