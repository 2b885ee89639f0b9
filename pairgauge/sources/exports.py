"""Export results to files, using reader and writer options that round-trip every value."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairgauge.config import ConfigError
from pairgauge.sources.storage import (
    count_paths,
    create_marker,
    is_file,
    join_path,
    rename,
)

# Quotes are doubled as in RFC 4180, and whitespace is preserved. Null is written as an empty field
# and the empty string as two quotes.
_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TEXT_OPTIONS = {"csv": _CSV, "json": {"ignoreNullFields": "false"}}
# Compressed text files and multiline CSV files are not splittable. Each is read by a single task,
# so limit their size.
_ROWS_PER_TEXT_FILE = 500_000
_MARKER = "_PAIRGAUGE_EXPORT"


def write_export(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    text_codec: str | None = None,
) -> None:
    """Write or replace the export at ``path``, in any format the session supports.

    An existing export stays in place until the new one is complete. It is then moved to a hidden
    sibling directory, ``_replaced-<id>``, and left to the storage retention policy. A non-empty
    path without an export marker is rejected, so a mistyped path cannot replace unrelated data.

    ``text_codec``, such as "gzip", compresses CSV and JSON. Other formats keep their own codec.
    """
    spark = rows.sparkSession
    has_contents = count_paths(spark, join_path(path, "*")) > 0
    if is_file(spark, path) or (
        has_contents and not is_file(spark, join_path(path, _MARKER))
    ):
        raise ConfigError(
            f"{path} holds other data than an export, and is not replaced"
        )

    attempt_id = uuid.uuid4().hex
    write_path = (
        join_path(path, "..", f"_unfinished-{attempt_id}") if has_contents else path
    )
    create_marker(spark, join_path(write_path, _MARKER))
    options = _write_options(file_format.lower(), text_codec)
    rows.write.mode("append").format(file_format).options(**options).save(write_path)
    if has_contents:
        rename(spark, path, join_path(path, "..", f"_replaced-{attempt_id}"))
        rename(spark, write_path, path)


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read an export written by ``write_export``."""
    reader = spark.read.format(file_format).schema(schema)
    if file_format.lower() == "csv":
        # The reader treats empty fields and strings equal to nullValue as null. A unique sentinel
        # prevents quoted empty strings from being read as null too.
        reader = reader.options(**_CSV, multiLine="true", nullValue=uuid.uuid4().hex)
    return reader.load(path)


def replace_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    text_codec: str | None = None,
) -> DataFrame:
    """Replace the export at ``path`` with ``rows`` and return a scan of the written files."""
    write_export(rows, path, file_format, text_codec)
    return read_export(rows.sparkSession, path, rows.schema, file_format)


def _write_options(file_format: str, text_codec: str | None) -> dict[str, str]:
    if file_format not in _TEXT_OPTIONS:
        return {}
    options = dict(_TEXT_OPTIONS[file_format])
    if text_codec:
        options["compression"] = text_codec
    if text_codec or file_format == "csv":
        options["maxRecordsPerFile"] = str(_ROWS_PER_TEXT_FILE)
    return options
