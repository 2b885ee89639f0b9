"""Build the version history (SCD Type 2) of truth pairs and restate matcher accuracy by day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.confusion import (
    COUNT_COLUMNS,
    error_class,
    classification_metrics,
)
from pairgauge.functions.rule import match_status
from pairgauge.functions.values import utc_day
from pairgauge.operators.joins import semi_join
from pairgauge.operators.ordered import (
    with_nearest_value,
    with_running_totals,
    slice_hot_groups,
)
from pairgauge.operators.ranking import get_latest_rows
from pairgauge.operators.reshape import union_all
from pairgauge.operators.skew import HotKeys, find_hot_keys
from pairgauge.plans.corrections.changes import (
    CHANGE_ORDER,
    is_upsert,
    is_valid_change,
    status_after_change,
)
from pairgauge.plans.pairs import (
    apply_exceptions,
    get_current_er,
    get_latest_pair_rows,
    get_current_truth,
    read_audit_inputs,
)
from pairgauge.schema import (
    CHANGE_TABLE,
    ENTITY_ID,
    ER_STATUS,
    ERROR_CLASS,
    EXCEPTION_TABLE,
    KEYS,
    REVIEW,
    TRUTH_STATUS,
    TRUTH_TABLE,
    VALUE_COLUMNS,
)
from pairgauge.sources.exports import replace_table
from pairgauge.sources.storage import join_path, new_scratch_path
from pairgauge.sources.tables import read_table, read_tables

_CONTENT_COLUMNS = (*VALUE_COLUMNS, REVIEW)
_VALIDITY_COLUMNS = ("version", "valid_from", "valid_to")


def build_truth_history(
    truth: DataFrame,
    changes: DataFrame,
    exceptions: DataFrame | None = None,
    rule: MatchRule = STANDARD_RULE,
) -> DataFrame:
    """Return every version of each truth pair with its validity period, status and all columns.

    ``valid_from`` is null for the original reviewed row and ``valid_to`` for the current version.
    Most pairs are never corrected and have a single version, so they skip the sort.
    """
    valid_df = changes.where(is_valid_change())
    changed_keys_df = valid_df.select(*KEYS).distinct()
    unchanged_df = get_current_truth(truth, exceptions, rule).join(
        changed_keys_df, list(KEYS), "left_anti"
    )

    content = F.struct(*_CONTENT_COLUMNS)
    baseline_df = get_latest_pair_rows(
        semi_join(truth, valid_df, KEYS, find_hot_keys(truth, KEYS))
    )
    deduped_df = get_latest_rows(valid_df, [*KEYS, "changed_at"], ["change_id"])
    events_df = union_all(
        [
            baseline_df.select(*KEYS, content.alias("content")),
            deduped_df.select(
                *KEYS, "changed_at", F.when(is_upsert(), content).alias("content")
            ),
        ]
    )
    hot_keys = find_hot_keys(valid_df, KEYS)
    periods_df = _build_validity_periods(events_df, hot_keys).withColumn(
        TRUTH_STATUS, match_status(rule)
    )
    corrected_df = apply_exceptions(periods_df, exceptions, hot_keys)
    versions_df = union_all(
        [corrected_df, unchanged_df.withColumn("version", F.lit(1))]
    )
    return versions_df.select(
        *KEYS, *_VALIDITY_COLUMNS, *_CONTENT_COLUMNS, TRUTH_STATUS
    )


def _build_validity_periods(events_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build versions from each pair's events, where ``content`` is the new row or null on delete.

    Events with the same content as the previous event are dropped as no-ops. Each remaining event
    closes the current version and, unless it is a delete, opens a new one.
    """
    order_by = ["changed_at"]
    content = F.col("content")
    sliced_df = slice_hot_groups(events_df, KEYS, order_by, hot_keys)
    lagged_df = with_nearest_value(
        sliced_df, KEYS, order_by, F.struct(content), "previous"
    )
    changed_df = (
        lagged_df.where(~content.eqNullSafe(F.col("previous.content")))
        .drop("previous")
        .withColumn("starts", content.isNotNull().cast("int"))
    )
    numbered_df = with_running_totals(changed_df, KEYS, order_by, ["starts"])
    periods_df = with_nearest_value(
        numbered_df, KEYS, order_by, F.col("changed_at"), "valid_to", later=True
    )
    return periods_df.where(content.isNotNull()).select(
        *KEYS,
        (F.col("starts_before") + 1).try_cast("int").alias("version"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        "content.*",
    )


def restate_accuracy(
    er: DataFrame,
    truth: DataFrame,
    exceptions: DataFrame | None,
    changes: DataFrame,
    rule: MatchRule = STANDARD_RULE,
) -> DataFrame:
    """Compute the confusion matrix as of the end of each UTC day with corrections.

    Counts are computed incrementally instead of auditing each day. A pair's last change of the day
    determines its class transition. Transitions are aggregated into daily deltas, then into running
    totals that start from the uncorrected truth.
    """
    valid_df = changes.where(is_valid_change()).withColumns(
        {"day": utc_day("changed_at"), TRUTH_STATUS: status_after_change(rule)}
    )
    # The uncorrected truth has a null day, which sorts before all others.
    states_df = union_all(
        [
            get_current_truth(truth, None, rule).select(*KEYS, TRUTH_STATUS),
            get_latest_rows(valid_df, [*KEYS, "day"], CHANGE_ORDER).select(
                *KEYS, "day", TRUTH_STATUS
            ),
        ]
    )
    # In both windows below, a partition holds at most one row per calendar day.
    transitions_df = (
        apply_exceptions(states_df, exceptions)
        .join(
            get_current_er(er, rule).select(*KEYS, ER_STATUS).hint("merge"), list(KEYS)
        )
        .withColumn(ERROR_CLASS, error_class())
        .withColumn(
            "left", F.lag(ERROR_CLASS).over(Window.partitionBy(*KEYS).orderBy("day"))
        )
    )
    new_class = F.col(ERROR_CLASS)
    prev_class = F.col("left")
    deltas = [
        (
            F.count_if(new_class == name.upper())
            - F.count_if(prev_class == name.upper())
        ).alias(name)
        for name in COUNT_COLUMNS
    ]
    daily_df = (
        union_all([transitions_df, valid_df.select("day", "change_id").distinct()])
        .groupBy("day")
        .agg(F.count("change_id").alias("changes"), *deltas)
    )
    totals_df = daily_df.withColumns(
        {name: F.sum(name).over(Window.orderBy("day")) for name in COUNT_COLUMNS}
    )
    return totals_df.where(F.col("day").isNotNull()).withColumns(
        classification_metrics()
    )


def truth_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each truth pair to a history table and return the validity periods."""
    versions_df = build_truth_history(
        *read_tables(spark, data_dir, TRUTH_TABLE, CHANGE_TABLE, EXCEPTION_TABLE)
    )
    history_dir = output_dir or new_scratch_path(spark, "truth-history")
    saved_df = replace_table(versions_df, join_path(history_dir, "versions"))
    return saved_df.select(
        *KEYS, *_VALIDITY_COLUMNS, ENTITY_ID, "er_score", REVIEW, TRUTH_STATUS
    )


def accuracy_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the matcher's accuracy as of each day on which the truth was corrected."""
    changes = read_table(spark, data_dir, CHANGE_TABLE)
    return restate_accuracy(*read_audit_inputs(spark, data_dir), changes)
