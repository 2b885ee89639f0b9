"""Composite keys and MD5 fingerprints of rows."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairgauge.config import parse_column_names
from pairgauge.functions.values import column, quote_identifier
from pairgauge.schema import (
    ER_STATUS,
    ERROR_CLASS,
    FINGERPRINT,
    COMPOSITE_KEY,
    REVIEW,
    TRUTH_STATUS,
)
from pairgauge.sources.tables import resolve_table

# These columns hold evaluation results rather than record data, so fingerprints exclude them.
JUDGEMENT_COLUMNS = (REVIEW, ER_STATUS, TRUTH_STATUS, ERROR_CLASS)

# Spark's bundled Jackson formats doubles like Java 19, regardless of the JVM version.
_NUMBER_WRITER = "com.fasterxml.jackson.core.io.NumberOutput"


def format_double(name: str) -> Column:
    """Format a double column with the fewest digits that round-trip exactly.

    On Java 17, a cast can emit extra digits, but only for values in scientific notation.
    """
    quoted = quote_identifier(name)
    return F.expr(
        f"CASE WHEN abs({quoted}) >= 1E7 OR ({quoted} != 0 AND abs({quoted}) < 1E-3) "
        f"THEN java_method('{_NUMBER_WRITER}', 'toString', {quoted}, true) "
        f"ELSE string({quoted}) END"
    )


def concat_as_text(
    columns: Iterable[str], separator: str = "-", double_columns: Collection[str] = ()
) -> Column:
    """Concatenate columns as strings with ``separator``, treating nulls as empty strings.

    ``double_columns`` holds the lowercase names of the columns to format with ``format_double``.
    """
    string_columns = (
        (
            format_double(name)
            if name.lower() in double_columns
            else column(name).cast("string")
        )
        for name in columns
    )
    return F.array_join(F.array(*string_columns), separator, "")


def fingerprint(df: DataFrame, columns: Iterable[str], separator: str = "-") -> Column:
    """Return the lowercase hex MD5 of ``columns``, concatenated with ``concat_as_text``."""
    return F.md5(concat_as_text(columns, separator, _get_double_columns(df)))


def with_fingerprint(
    table: DataFrame | str,
    key_columns: str | Iterable[str],
    columns: Iterable[str] | None = None,
    exclude: Collection[str] = JUDGEMENT_COLUMNS,
    separator: str = "-",
) -> DataFrame:
    """Add a composite key (``key_columns``) and a row hash (``md5_hash_concat_column``).

    Args:
        table: a DataFrame, or the name of a table or view in the active session.
        key_columns: the key columns, as a list or a comma-separated string.
        columns: the columns to hash, in order. Defaults to all columns.
        exclude: columns that are never hashed.
        separator: the delimiter between values. It is not escaped if a value contains it.
    """
    df = resolve_table(table)
    hash_columns = [name for name in columns or df.columns if name not in exclude]
    return df.withColumns(
        {
            COMPOSITE_KEY: concat_as_text(
                parse_column_names(key_columns), separator, _get_double_columns(df)
            ),
            FINGERPRINT: fingerprint(df, hash_columns, separator),
        }
    )


def _get_double_columns(df: DataFrame) -> set[str]:
    return {name.lower() for name, dtype in df.dtypes if dtype == "double"}
