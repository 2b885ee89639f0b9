import pytest

from pairgauge import ConfigError, diff_tables
from pairgauge.schema import MISMATCH_CODE, SIDE_FLAG, VALIDATION_STATUS
from tests.support.compare import index_by_key, to_sorted_tuples
from tests.support.rows import make_dataframe

TYPES = {"id": "int", "name": "string", "price.net": "double"}


def test_reports_matches_mismatches_and_unmatched_keys():
    nan = float("nan")
    left = make_dataframe(
        [(1, None, nan), (2, "", 1.0), (3, "c", 1.0), (None, "n", 1.0)], **TYPES
    )
    right = make_dataframe(
        [(1, None, nan), (2, None, 2.0), (4, "d", 1.0), (None, "n", 1.0)], **TYPES
    )
    columns = (
        VALIDATION_STATUS,
        MISMATCH_CODE,
        "mismatches_columns",
        "mismatch_deviation",
        SIDE_FLAG,
    )
    assert index_by_key(diff_tables(left, right, "id"), "id", *columns) == {
        1: ("Match", "111", "", 0, None),
        2: ("Mismatch", "100", "name,price.net", 66, None),
        3: ("Mismatch", "000", "id,name,price.net", 100, False),
        4: ("Mismatch", "000", "id,name,price.net", 100, True),
        None: ("Match", "111", "", 0, None),
    }


def test_compares_nested_and_mismatched_types_on_composite_key(spark):
    left = spark.sql(
        """SELECT 1 a, 'x' b, map('p', 1, 'q', 2) tags, array(struct(map(1, 2) AS m)) parts,
        parse_json('{"k": 1}') document, 5 amount, 'five' spelled, 'only here' unshared"""
    )
    right = spark.sql(
        """SELECT 'x' b, 1 a, map('q', 2, 'p', 1) tags, array(struct(map(1, 3) AS m)) parts,
        parse_json('{"k":1}') document, 5.0 amount, 5 spelled"""
    )
    diff_df = diff_tables(left, right, "a, b")
    assert to_sorted_tuples(diff_df, "a", "b", MISMATCH_CODE, "mismatches_columns") == [
        (1, "x", "1110110", "parts,spelled")
    ]


def test_rejects_missing_key_column():
    with pytest.raises(ConfigError, match="key columns: id"):
        diff_tables(
            make_dataframe([], **TYPES), make_dataframe([], name="string"), "id"
        )


def test_rejects_duplicate_keys():
    duplicates_df = make_dataframe([(None, "a", 1.0), (None, "b", 1.0)], **TYPES)
    with pytest.raises(ConfigError, match="the right table has 2 rows with"):
        diff_tables(make_dataframe([], **TYPES), duplicates_df, "id")
