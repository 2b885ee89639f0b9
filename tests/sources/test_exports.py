from itertools import cycle

import pytest

from pairgauge import ConfigError
from pairgauge.sources import exports
from pairgauge.sources.exports import replace_table
from tests.support.awkward import NUMBERS, TEXTS
from tests.support.compare import to_sorted_tuples
from tests.support.failures import failing_rows
from tests.support.rows import make_dataframe

# Synthetic edge-case strings for delimited file parsers.
SPECIAL_STRINGS = [
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "#",
    "\n",
    "\r",
    "a\n\nb",
    "\t",
    "\\N",
    "NaN",
    '"a",b',
]


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_export_overwrites_previous_export_and_round_trips(tmp_path, file_format):
    rows = zip(
        [*SPECIAL_STRINGS, *TEXTS],
        cycle([*NUMBERS, 0.1 + 0.2]),
        cycle([None, True, False]),
    )
    df = make_dataframe(rows, text="string", number="double", flag="boolean")
    replace_table(
        make_dataframe([("earlier",)], text="string"), str(tmp_path), file_format
    )
    assert repr(
        to_sorted_tuples(replace_table(df, str(tmp_path), file_format))
    ) == repr(to_sorted_tuples(df))


@pytest.mark.parametrize(
    "texts", [[], [*SPECIAL_STRINGS, *TEXTS]], ids=["empty", "awkward"]
)
@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_compressed_text_round_trips(tmp_path, file_format, texts):
    df = make_dataframe(
        zip(texts, cycle([*NUMBERS, 0.1 + 0.2])), text="string", number="double"
    )
    saved_df = replace_table(df, str(tmp_path), file_format, "gzip")
    assert repr(to_sorted_tuples(saved_df)) == repr(to_sorted_tuples(df))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_compressed_text_respects_max_rows_per_file(
    spark, tmp_path, monkeypatch, file_format
):
    monkeypatch.setattr(exports, "_ROWS_PER_TEXT_FILE", 4)
    df = spark.range(10, numPartitions=1)
    assert to_sorted_tuples(
        replace_table(df, str(tmp_path), file_format, "gzip")
    ) == to_sorted_tuples(df)
    assert len(list(tmp_path.glob(f"part-*.{file_format}.gz"))) == 3


@pytest.mark.parametrize("target", ["", "pairs.parquet"])
def test_does_not_overwrite_unrelated_data(spark, tmp_path, target):
    (tmp_path / "pairs.parquet").write_text("kept")
    with pytest.raises(ConfigError, match="other data"):
        replace_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "pairs.parquet").read_text() == "kept"


def test_does_not_overwrite_non_export_spark_table(spark, tmp_path):
    table_path = str(tmp_path / "table")
    spark.range(3).write.parquet(table_path)
    with pytest.raises(ConfigError, match="other data"):
        replace_table(spark.range(1), table_path)
    assert spark.read.parquet(table_path).count() == 3


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export_path = str(tmp_path / "export")
    with failing_rows(spark, "id") as failing_df:
        replace_table(failing_df, export_path)
    replace_table(spark.range(3), export_path)
    with failing_rows(spark, "id") as failing_df:
        replace_table(failing_df, export_path)
    assert to_sorted_tuples(
        replace_table(spark.read.parquet(export_path).where("id > 0"), export_path)
    ) == [(1,), (2,)]
