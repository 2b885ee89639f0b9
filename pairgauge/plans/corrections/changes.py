"""Validate changes in the correction log and select the latest change for each pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.rule import match_status
from pairgauge.functions.values import null_as_false, has_pair_keys
from pairgauge.operators.ranking import get_latest_rows
from pairgauge.plans.pairs import apply_exceptions
from pairgauge.schema import CHANGE_TYPES, KEYS, TRUTH_STATUS

# Changes are applied in event-time order, not arrival order.
CHANGE_ORDER = ("changed_at", "change_id")
CHANGE_ORDER_TYPES = {name: CHANGE_TYPES[name] for name in CHANGE_ORDER}


def is_valid_change() -> Column:
    return has_pair_keys() & null_as_false(
        F.col("change_type").isin("upsert", "delete")
    )


def is_upsert() -> Column:
    return F.col("change_type") == "upsert"


def status_after_change(rule: MatchRule = STANDARD_RULE) -> Column:
    """Return the rule-based match status of an upserted truth row, or null for a delete."""
    return F.when(is_upsert(), match_status(rule))


def get_latest_changes(
    changes: DataFrame,
    exceptions: DataFrame | None = None,
    rule: MatchRule = STANDARD_RULE,
) -> DataFrame:
    """Return the latest valid change for each pair, with the resulting ``match_status_manual``."""
    valid_df = changes.where(is_valid_change()).withColumn(
        TRUTH_STATUS, status_after_change(rule)
    )
    return apply_exceptions(get_latest_rows(valid_df, KEYS, CHANGE_ORDER), exceptions)
