"""Track whether accepted matches are reviewed on time, using scoring and review event streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.rule import is_match
from pairgauge.functions.values import has_pair_keys
from pairgauge.operators.joins import semi_join
from pairgauge.operators.ordered import (
    with_nearest_value,
    with_running_totals,
    slice_hot_groups,
)
from pairgauge.operators.reshape import unpivot_cells, union_all, union_labelled
from pairgauge.operators.skew import HotKeys, find_hot_keys
from pairgauge.schema import ER_TABLE, KEY_TYPES, KEYS, REVIEW, ROW_ID, TRUTH_TABLE
from pairgauge.sources.batches import BATCH, BatchLog, UpsertTable
from pairgauge.sources.storage import join_path, new_scratch_path, scratch_scope
from pairgauge.sources.tables import stream_table
from pairgauge.streaming.runner import (
    AVAILABLE_NOW,
    StreamJob,
    Trigger,
    start_foreach_batch,
)

REVIEW_DEADLINE = timedelta(hours=168)

_MICROSECOND = timedelta(microseconds=1)
# Timestamp ties sort as interval start, review, interval end, making both bounds inclusive.
_OPENS, _REVIEWED, _CLOSES = 0, 1, 2

_EVENT_TYPES = {
    "kind": "string",
    **KEY_TYPES,
    ROW_ID: "bigint",
    "at": "bigint",
    REVIEW: "string",
}
_LAG_TYPES = {
    ROW_ID: "bigint",
    **KEY_TYPES,
    "scored_at": "timestamp",
    "timely_reviews": "bigint",
    "first_reviewed_at": "timestamp",
    REVIEW: "string",
    "lag_seconds": "bigint",
}


def build_review_events(
    er_df: DataFrame, truth_df: DataFrame, rule: MatchRule = STANDARD_RULE
) -> DataFrame:
    """Union accepted matches and reviews as events, with ``at`` in epoch microseconds."""
    events_by_kind = {
        "scoring": er_df.where(is_match(rule)).withColumn(
            "at", F.unix_micros("scored_at")
        ),
        "review": truth_df.withColumn("at", F.unix_micros("reviewed_at")),
    }
    events_df = union_labelled("kind", events_by_kind).select(*_EVENT_TYPES)
    return events_df.where(has_pair_keys() & F.col("at").isNotNull())


def compute_review_lags(
    events_df: DataFrame, hot_keys: HotKeys, deadline: timedelta = REVIEW_DEADLINE
) -> DataFrame:
    """Return each scoring event with its pair's on-time review count and first on-time review.

    A range join between scoring events and reviews would be quadratic for a hot key. Instead, the
    bounds of each review interval are sorted together with the pair's reviews. An interval's count
    is the running review count at its end minus that at its start, and its first review is the next
    one after its start.
    """
    event_time, marker = F.col("at"), F.col("mark")
    deduped_df = events_df.distinct()
    bounds = {
        _OPENS: {"at": event_time},
        _CLOSES: {"at": event_time + deadline // _MICROSECOND},
    }
    bounds_df = deduped_df.where("kind = 'scoring'").select(
        *KEYS, ROW_ID, unpivot_cells("mark", bounds)
    )
    reviews_df = (
        deduped_df.where("kind = 'review'")
        .withColumn("mark", F.lit(_REVIEWED))
        .drop("kind")
    )

    order_by = ["at", "mark", ROW_ID]
    timeline_df = union_all([bounds_df, reviews_df]).withColumn(
        "reviews", (marker == _REVIEWED).cast("int")
    )
    totals_df = with_running_totals(
        slice_hot_groups(timeline_df, KEYS, order_by, hot_keys),
        KEYS,
        order_by,
        ["reviews"],
    )
    review = F.when(marker == _REVIEWED, F.struct("at", REVIEW))
    next_review_df = with_nearest_value(
        totals_df, KEYS, order_by, review, "next_review", later=True
    )

    is_start = marker == _OPENS
    reviews_before = F.col("reviews_before")
    intervals_df = (
        next_review_df.where(marker != _REVIEWED)
        .groupBy(ROW_ID, *KEYS)
        .agg(
            F.min("at").alias("at"),
            F.sum(F.when(is_start, -reviews_before).otherwise(reviews_before)).alias(
                "timely_reviews"
            ),
            F.max(F.when(is_start, F.col("next_review"))).alias("next_review"),
        )
    )
    first_review = F.when(F.col("timely_reviews") > 0, F.col("next_review"))
    return intervals_df.select(
        ROW_ID,
        *KEYS,
        F.timestamp_micros(event_time).alias("scored_at"),
        "timely_reviews",
        F.timestamp_micros(first_review["at"]).alias("first_reviewed_at"),
        first_review[REVIEW].alias(REVIEW),
        F.floor((first_review["at"] - event_time) / 1_000_000).alias("lag_seconds"),
    )


def start_review_lag(
    er_stream: DataFrame,
    truth_stream: DataFrame,
    output_dir: str,
    deadline: timedelta = REVIEW_DEADLINE,
    rule: MatchRule = STANDARD_RULE,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamJob:
    """Incrementally maintain the ``compute_review_lags`` result, however late events arrive.

    Events are appended to a log. Each batch recomputes only the pairs it contains, and only within
    ``deadline`` of its event-time range, which lets the log scan skip older files.
    """
    spark = er_stream.sparkSession
    event_log = BatchLog(spark, join_path(output_dir, "events"), _EVENT_TYPES)
    result_table = UpsertTable(
        spark, join_path(output_dir, "result"), _LAG_TYPES, [ROW_ID]
    )
    deadline_micros = deadline // _MICROSECOND

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_range = Observation()
        event_log.write(
            batch_df.observe(
                time_range, F.min("at").alias("min"), F.max("at").alias("max")
            ),
            batch_id,
        )
        if time_range.get["min"] is None:
            return
        # Scoring events in [start, end] may be affected; their reviews extend to end + deadline.
        start = time_range.get["min"] - deadline_micros
        end = time_range.get["max"]
        history_df = event_log.read(event_log.batches(before=batch_id + 1)).drop(BATCH)
        in_range_df = history_df.where(
            F.col("at").between(start, end + deadline_micros)
        )
        with scratch_scope(spark):
            hot_keys = find_hot_keys(in_range_df, KEYS)
            # Skip the semi join for the first batch, which contains every pair in the log.
            affected_df = (
                semi_join(in_range_df, event_log.read([batch_id]), KEYS, hot_keys)
                if batch_id
                else in_range_df
            )
            lags_df = compute_review_lags(affected_df, hot_keys, deadline)
            result_table.upsert(
                lags_df.where(F.unix_micros("scored_at") <= end), batch_id
            )

    event_stream = build_review_events(er_stream, truth_stream, rule)
    return StreamJob(
        [start_foreach_batch(event_stream, process_batch, output_dir, trigger)],
        result_table.read,
    )


def stream_review_lag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream scoring and review events and report which accepted matches were reviewed within a week."""
    return start_review_lag(
        stream_table(spark, data_dir, ER_TABLE),
        stream_table(spark, data_dir, TRUTH_TABLE),
        output_dir or new_scratch_path(spark, "stream"),
    ).finish()
