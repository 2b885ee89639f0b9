import pytest
from pyspark.sql import functions as F

from pairgauge.functions import codes
from tests.support.compare import index_by_key, to_sorted_tuples
from tests.support.rows import make_dataframe

LOOKUP = ["a", "b", "c", "target_entity_id", "e"]


def test_code_has_one_digit_per_condition_and_treats_null_as_mismatch(spark):
    code = codes.build_mismatch_code(
        [F.lit(True), F.lit(False), F.lit(None).cast("boolean")]
    )
    assert spark.range(1).select(code).first()[0] == "100"


def test_decodes_mismatched_columns_and_deviation_up_to_lookup_length():
    expected = {
        "11111": ("", 0),
        "01101": ("a,target_entity_id", 40),
        "00000": ("a,b,c,target_entity_id,e", 100),
        "10": ("b", 20),
        "1111100": ("", 0),
        "": ("", 0),
        None: (None, None),
    }
    df = make_dataframe([(code,) for code in expected], code="string")
    decoded_df = df.select("code", *codes.decode_mismatch_code(F.col("code"), LOOKUP))
    assert (
        index_by_key(decoded_df, "code", "mismatches_columns", "mismatch_deviation")
        == expected
    )


@pytest.mark.parametrize("width", [21, 24, 29, 50])
def test_deviation_is_rounded_down_exactly(width):
    df = make_dataframe(
        [(zeros, "0" * zeros) for zeros in range(width + 1)], zeros="int", code="string"
    )
    percent = codes.mismatch_percentage(F.col("code"), [str(i) for i in range(width)])
    actual = index_by_key(df.withColumn("percent", percent), "zeros", "percent")
    assert actual == {zeros: 100 * zeros // width for zeros in range(width + 1)}


def test_empty_lookup_is_rejected():
    with pytest.raises(ValueError, match="at least one column"):
        codes.mismatch_percentage(F.col("code"), [])


def categorize_cases(cases, lookup):
    df = make_dataframe(cases, code="string", flag="boolean")
    code, flag = F.col("code"), F.col("flag")
    result_df = df.select(
        "*", codes.status_from_code(code), codes.mismatch_type(code, flag, lookup)
    )
    return {row[:2]: row[2:] for row in to_sorted_tuples(result_df)}


def test_all_mismatch_categories():
    expected = {
        ("11111", None): ("Match", "NA"),
        ("11101", None): ("Mismatch", "Only WE_PID mismatch"),
        ("01101", None): ("Mismatch", "WE_PID and other column mismatch"),
        ("1110110", None): ("Mismatch", "WE_PID and other column mismatch"),
        ("00111", None): ("Mismatch", "Other columns mismatch"),
        ("1111110", None): ("Mismatch", "Other columns mismatch"),
        ("00000", False): ("Mismatch", "Extra Record in ER Output"),
        ("00000", True): ("Mismatch", "Record Missing from ER Output"),
        ("11111", False): ("Match", "Unknown Error"),
        ("11111", True): ("Match", "Unknown Error"),
        ("011x1", None): ("Mismatch", "Unknown Error"),
        (None, None): (None, None),
        (None, True): (None, None),
    }
    assert categorize_cases(expected, LOOKUP) == expected


@pytest.mark.parametrize("code, lookup", [("11101", list("abcde")), ("101", LOOKUP)])
def test_entity_id_missing_from_code_is_treated_as_matching(code, lookup):
    actual = categorize_cases([(code, None)], lookup)
    assert actual == {(code, None): ("Mismatch", "Other columns mismatch")}
