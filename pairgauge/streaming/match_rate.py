"""Sliding-window match rate per feed, for detecting problems before ground truth is available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.rule import is_match
from pairgauge.functions.values import any_of
from pairgauge.operators.joins import anti_join
from pairgauge.operators.reshape import union_all
from pairgauge.schema import ER_TABLE, ROW_ID, SCORES
from pairgauge.sources.batches import UpsertTable
from pairgauge.sources.storage import join_path, new_scratch_path
from pairgauge.sources.tables import stream_table
from pairgauge.streaming.runner import (
    AVAILABLE_NOW,
    StreamJob,
    Trigger,
    start_foreach_batch,
)

_WINDOW_KEYS = ("window_start", "feed")
_COUNT_COLUMNS = ("scorings", "matched", "incomplete")
_WINDOW_TYPES = {
    "window_start": "timestamp",
    "feed": "string",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "match_rate": "double",
}


def start_match_rate(
    er_stream: DataFrame,
    output_dir: str,
    rule: MatchRule = STANDARD_RULE,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Aggregate scoring events per feed over 24-hour windows that slide every 6 hours.

    Redelivered rows are deduplicated, and ``incomplete`` counts rows with any null score. Late rows
    are never dropped, so ``<output_dir>/scorings`` retains every row id on shared storage. Each
    batch adds only previously unseen rows to the window counts.
    """
    scoring_stream = er_stream.where(F.col("scored_at").isNotNull()).select(
        ROW_ID,
        "feed",
        "scored_at",
        is_match(rule).alias("matched"),
        any_of(F.col(name).isNull() for name in SCORES).alias("incomplete"),
    )
    spark = er_stream.sparkSession
    dedup_table = UpsertTable(
        spark, join_path(output_dir, "scorings"), dict(scoring_stream.dtypes), [ROW_ID]
    )
    result_table = UpsertTable(
        spark, join_path(output_dir, "result"), _WINDOW_TYPES, _WINDOW_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = dedup_table.read(before=batch_id, only=batch_df)
        dedup_table.upsert(anti_join(batch_df.distinct(), seen_df, [ROW_ID]), batch_id)
        delta_df = _count_by_window(dedup_table.upserts.read([batch_id]))
        grouped = union_all(
            [delta_df, result_table.read(before=batch_id, only=delta_df)]
        ).groupBy(*_WINDOW_KEYS)
        totals_df = grouped.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        result_table.upsert(
            totals_df.withColumn("match_rate", F.col("matched") / F.col("scorings")),
            batch_id,
        )

    return StreamJob(
        [start_foreach_batch(scoring_stream, process_batch, output_dir, trigger)],
        result_table.read,
    )


def _count_by_window(events_df: DataFrame) -> DataFrame:
    window_start = F.window("scored_at", "24 hours", "6 hours")["start"].alias(
        "window_start"
    )
    return events_df.groupBy(window_start, "feed").agg(
        F.count("*").alias("scorings"),
        F.count_if("matched").alias("matched"),
        F.count_if("incomplete").alias("incomplete"),
    )


def stream_match_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the matcher output and return each feed's match rate over sliding 24-hour windows."""
    job_dir = output_dir or new_scratch_path(spark, "stream")
    return start_match_rate(stream_table(spark, data_dir, ER_TABLE), job_dir).finish()
