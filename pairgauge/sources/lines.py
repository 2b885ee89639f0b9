"""Parse pair records from raw CSV or JSON lines.

Both readers take a DataFrame with a ``raw_line`` column and add ``status`` and the pair columns.
The pair columns are null unless the status is 'ok'.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairgauge.functions.values import any_of, null_as_false
from pairgauge.schema import PAIR_COLUMNS, PAIR_TYPES, to_ddl

OK = "ok"
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"

_TEXT_TYPES = {name: dtype for name, dtype in PAIR_TYPES.items() if dtype == "string"}
_NUMBER_TYPES = {name: dtype for name, dtype in PAIR_TYPES.items() if dtype != "string"}

_CSV_HEADER = ",".join(PAIR_COLUMNS)
_CSV_OPTIONS = {"escape": '"'}
# Spark's CSV reader accepts unclosed quotes and numbers such as 'NaN' and '1d', so line and number
# formats are validated separately. Possessive quantifiers keep matching time linear on long fields.
_CSV_FIELD = '(?>"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{len(PAIR_COLUMNS) - 1}}}\z"
_CSV_NUMBERS = {
    "double": r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z",
    "int": r"\A-?[0-9]+\z",
}

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}
# Matches the next numeric literal outside a string (group 2) and the text before it (group 1).
_JSON_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)(?=\s*[,\]}])"
)


def read_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines with fields in pair column order. Empty lines and headers are skipped."""
    line = F.col("raw_line")
    string_schema = to_ddl(dict.fromkeys(PAIR_COLUMNS, "string"))
    parsed = lines.where(~line.isin("", _CSV_HEADER)).withColumn(
        "fields", F.from_csv(line, string_schema, _CSV_OPTIONS)
    )
    fields = {name: F.col(f"fields.{name}") for name in PAIR_COLUMNS}
    values = {name: fields[name].try_cast(dtype) for name, dtype in PAIR_TYPES.items()}
    has_invalid_number = any_of(
        ~fields[name].rlike(_CSV_NUMBERS[dtype])
        for name, dtype in _NUMBER_TYPES.items()
    )
    rank_overflows = fields["er_rank"].isNotNull() & values["er_rank"].isNull()
    status = _parse_status(~line.rlike(_CSV_LINE), has_invalid_number | rank_overflows)
    return _select_parsed_columns(parsed, lines.columns, status, values)


def read_json_lines(lines: DataFrame) -> DataFrame:
    """Parse one JSON object per line, matching fields by name. Empty lines are skipped."""
    line = F.col("raw_line")
    # Spark's JSON reader stops after the first value. To detect trailing content, wrap the line in
    # a two-element array whose second element is a unique sentinel.
    sentinel = uuid.uuid4().hex
    # The reader would also round numbers in string columns, so encode them as tagged strings.
    tagged_line = F.regexp_replace(line, _JSON_NUMBER, f'$1"<{sentinel}$2>"')
    wrapped_line = F.concat(
        F.lit("["), tagged_line, F.lit(f',{{"_end":"{sentinel}"}}]')
    )
    string_fields = F.from_json(
        wrapped_line,
        f"array<struct<{to_ddl(_TEXT_TYPES)}, _end string>>",
        _JSON_OPTIONS,
    )
    numeric_fields = F.from_json(
        line, f"{to_ddl(_NUMBER_TYPES)}, _unreadable string", _JSON_OPTIONS
    )
    parsed = lines.where(line != "").withColumns(
        {"texts": string_fields, "numbers": numeric_fields}
    )

    record = F.get("texts", 0)
    end_marker = F.get("texts", 1)
    is_well_formed = (
        (F.size("texts") == 2) & record.isNotNull() & (end_marker["_end"] == sentinel)
    )
    values = {
        name: (
            F.regexp_replace(record[name], f'"?<{sentinel}([^>]*)>"?', "$1")
            if name in _TEXT_TYPES
            else F.col(f"numbers.{name}")
        )
        for name in PAIR_COLUMNS
    }
    status = _parse_status(
        ~null_as_false(is_well_formed), F.col("numbers._unreadable").isNotNull()
    )
    return _select_parsed_columns(parsed, lines.columns, status, values)


def _parse_status(is_malformed: Column, has_invalid_number: Column) -> Column:
    return (
        F.when(is_malformed, MALFORMED)
        .when(has_invalid_number, BAD_NUMBER)
        .otherwise(OK)
    )


def _select_parsed_columns(
    parsed: DataFrame,
    passthrough_columns: list[str],
    status: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    is_ok = F.col("status") == OK
    return parsed.withColumn("status", status).select(
        *passthrough_columns,
        "status",
        *(F.when(is_ok, value).alias(name) for name, value in values.items()),
    )
