"""Deduplicated views of matcher output and ground truth that most jobs build on.

Both tables contain duplicate pairs, because rows are redelivered and pairs are rescored or
reviewed again. A pair's current row is the one with the highest ``row_id``.

Everything here is partitioned by both pair keys, never by just one, so a hot record key is spread
across all tasks. Each table is shuffled once: deduplication, the exception lookup and the join of
the two sides reuse that partitioning, and only the columns a job reads are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import STANDARD_RULE, MatchRule
from pairgauge.functions.confusion import error_class
from pairgauge.functions.rule import match_status, invert_status_if
from pairgauge.functions.values import column, has_pair_keys
from pairgauge.operators.joins import lookup
from pairgauge.operators.ranking import get_latest_rows
from pairgauge.operators.sides import ER, TRUTH
from pairgauge.operators.skew import HotKeys
from pairgauge.schema import (
    ER_STATUS,
    ER_TABLE,
    ERROR_CLASS,
    EXCEPTION_TABLE,
    KEYS,
    ROW_ID,
    TRUTH_STATUS,
    TRUTH_TABLE,
    VALUE_COLUMNS,
)
from pairgauge.sources.tables import read_tables

# Columns present on both sides, which get a side suffix to disambiguate them after the join.
TWO_SIDED_COLUMNS = (ROW_ID, *VALUE_COLUMNS)

IS_EXCEPTION = "_listed"


def get_latest_pair_rows(df: DataFrame) -> DataFrame:
    """Return the latest row for each pair, dropping rows with a missing key."""
    return get_latest_rows(df.where(has_pair_keys()), KEYS, [ROW_ID])


def get_current_er(er: DataFrame, rule: MatchRule = STANDARD_RULE) -> DataFrame:
    """Return the latest matcher row for each pair, with ``match_status_er`` added."""
    return get_latest_pair_rows(er.withColumn(ER_STATUS, match_status(rule)))


def get_current_truth(
    truth: DataFrame,
    exceptions: DataFrame | None = None,
    rule: MatchRule = STANDARD_RULE,
) -> DataFrame:
    """Return the latest ground truth row for each pair, with ``match_status_manual`` added."""
    latest_truth = get_latest_pair_rows(
        truth.withColumn(TRUTH_STATUS, match_status(rule))
    )
    return apply_exceptions(latest_truth, exceptions)


def apply_exceptions(
    df: DataFrame,
    exceptions: DataFrame | None,
    hot_keys: HotKeys | None = None,
    join_keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Invert ``match_status_manual`` on the rows whose pair is in the exception list.

    Args:
        df: rows with the status assigned by the match rule.
        exceptions: the manually maintained list, which may contain duplicates and null keys.
        hot_keys: the skewed pairs, for inputs that may have many rows per pair. Omit it when there
            are few rows per pair, so that the join reuses the existing partitioning.
        join_keys: the names of the pair key columns in ``df``.
    """
    if exceptions is None:
        return df
    exception_pairs = get_exception_pairs(exceptions, join_keys)
    if hot_keys is None:
        flagged = df.join(exception_pairs, list(join_keys), "left")
    else:
        flagged = lookup(df, exception_pairs, join_keys, crowds=hot_keys)
    status = invert_status_if(F.col(IS_EXCEPTION), F.col(TRUTH_STATUS))
    return flagged.withColumn(TRUTH_STATUS, status).select(*map(column, df.columns))


def get_exception_pairs(
    exceptions: DataFrame, join_keys: Sequence[str] = KEYS
) -> DataFrame:
    """Return distinct exception pairs that have both keys, renamed to ``join_keys`` and flagged."""
    pairs = exceptions.where(has_pair_keys()).select(*KEYS).distinct()
    return pairs.toDF(*join_keys).withColumn(IS_EXCEPTION, F.lit(True))


def pair_up(
    er: DataFrame,
    truth: DataFrame,
    exceptions: DataFrame | None = None,
    rule: MatchRule = STANDARD_RULE,
    how: str = "inner",
) -> DataFrame:
    """Join each pair's latest matcher and truth rows, adding both statuses and the error class.

    ``how`` is the join type with the matcher on the left. Shared columns are suffixed with ``_er``
    and ``_truth``. To reuse one join across several reports, materialize the ``"full"`` result.
    """
    er_side = ER.tag(get_current_er(er, rule), TWO_SIDED_COLUMNS)
    truth_side = TRUTH.tag(
        get_current_truth(truth, exceptions, rule), TWO_SIDED_COLUMNS
    )
    # Both sides are already partitioned and sorted by pair, so a sort-merge join needs no shuffle.
    paired = er_side.join(truth_side.hint("merge"), list(KEYS), how)
    return paired.withColumn(ERROR_CLASS, error_class())


def filter_common_pairs(paired: DataFrame) -> DataFrame:
    """Filter ``pair_up`` output to pairs present in both tables, i.e. those with an error class."""
    return paired.where(ER(ROW_ID).isNotNull() & TRUTH(ROW_ID).isNotNull())


def read_er_and_truth(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the matcher output and ground truth from ``data_dir``."""
    return read_tables(spark, data_dir, ER_TABLE, TRUTH_TABLE)


def read_audit_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the matcher output, ground truth and exception list from ``data_dir``."""
    return read_tables(spark, data_dir, ER_TABLE, TRUTH_TABLE, EXCEPTION_TABLE)
