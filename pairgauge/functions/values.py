"""General-purpose column predicates and conversions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairgauge.schema import REVIEW, SOURCE_KEY, TARGET_KEY, to_ddl

VERDICT_MATCH = "match"
VERDICT_NO_MATCH = "no match"

_SECONDS_PER_DAY = 86_400


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def is_finite(number: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def has_pair_keys() -> Column:
    """Check that both pair keys are non-null. Empty strings are valid keys."""
    return F.col(SOURCE_KEY).isNotNull() & F.col(TARGET_KEY).isNotNull()


def review_verdict() -> Column:
    """Return the trimmed, lowercased human review if it is 'match' or 'no match', else null."""
    normalized_review = F.lower(F.trim(REVIEW))
    return F.when(
        normalized_review.isin(VERDICT_MATCH, VERDICT_NO_MATCH), normalized_review
    )


def is_confirmed_match() -> Column:
    """Check whether the human verdict is 'match'; null if there is no verdict."""
    return review_verdict() == VERDICT_MATCH


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_week(timestamp_col: str) -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    day = utc_day(timestamp_col)
    return F.date_sub(day, F.weekday(day))


def concat_names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order; '' if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their mode, breaking ties by the smallest value."""
    return F.min(
        F.struct((-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value"))
    )["value"]


def literal_struct_array(
    rows: Sequence[Mapping[str, Any]], schema: Mapping[str, str]
) -> Column:
    """Convert a small list of Python rows to a literal array of structs for use with ``inline``."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{to_ddl(schema)}>>")
