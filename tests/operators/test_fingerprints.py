from decimal import Decimal
from hashlib import md5
from math import inf, nan
from random import Random

import pytest
from pyspark.errors import AnalysisException

from pairgauge import with_fingerprint
from pairgauge.operators.fingerprints import format_double
from pairgauge.schema import FINGERPRINT, COMPOSITE_KEY
from tests.support.compare import index_by_key, to_sorted_tuples
from tests.support.plans import get_final_plan
from tests.support.rows import make_dataframe


def md5_hex(text):
    return md5(text.encode()).hexdigest()


def test_view_fingerprint_excludes_review_columns():
    review_columns = [
        "human_review",
        "match_status_er",
        "match_status_manual",
        "error_matrix",
    ]
    df = make_dataframe(
        [("k", 1, " zoë", "a", "b", "c", "d"), ("k", None, None)],
        code="string",
        number="int",
        name="string",
        **dict.fromkeys(review_columns, "string"),
    )
    df.createOrReplaceTempView("people")
    result_df = with_fingerprint("people", "code, number")
    assert result_df.columns == [*df.columns, COMPOSITE_KEY, FINGERPRINT]
    assert index_by_key(result_df, COMPOSITE_KEY, FINGERPRINT) == {
        "k-1": md5_hex("k-1- zoë"),
        "k-": md5_hex("k--"),
    }


def test_doubles_use_shortest_representation():
    values_by_text = {
        "0.12": 0.12,
        "87.0": 87.0,
        "-0.0": -0.0,
        "5.0E-4": 5e-4,
        "1.25E7": 1.25e7,
    }
    values_by_text |= {"NaN": nan, "Infinity": inf}
    result_df = with_fingerprint(
        make_dataframe([(value,) for value in values_by_text.values()], x="double"), "x"
    )
    assert index_by_key(result_df, COMPOSITE_KEY, FINGERPRINT) == {
        text: md5_hex(text) for text in values_by_text
    }


def test_format_double_matches_python_repr_digits_for_edge_cases_and_random_values():
    rng = Random(1)
    numbers = [1e23, 2e23, *(2.0**power for power in range(-70, 70))]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 25) for _ in range(50_000)]
    numbers += [rng.random() * 10 ** rng.randint(-300, 300) for _ in range(20_000)]
    df = make_dataframe([(number,) for number in numbers], x="double")
    for number, text in to_sorted_tuples(df.withColumn("text", format_double("x"))):
        assert Decimal(text) == Decimal(repr(number))


def test_fingerprint_uses_shortest_double_representation_without_python_udfs():
    df = make_dataframe([("k", 2.0**-24, 2e23)], k="string", x="double", y="double")
    result_df = with_fingerprint(df, "k")
    assert index_by_key(result_df, "k", FINGERPRINT) == {
        "k": md5_hex("k-5.960464477539063E-8-2.0E23")
    }
    assert "Python" not in get_final_plan(result_df)


def test_composite_key_uses_shortest_double_representation():
    df = make_dataframe([("k", 2e23)], k="string", x="double")
    assert to_sorted_tuples(with_fingerprint(df, "k, x"), COMPOSITE_KEY) == [
        ("k-2.0E23",)
    ]


def test_custom_separator_avoids_collisions_for_keys_with_dashes():
    df = make_dataframe([("a-b", "c"), ("a", "b-c")], left="string", right="string")
    assert (
        with_fingerprint(df, "left,right").select(COMPOSITE_KEY).distinct().count() == 1
    )
    custom_separator_df = with_fingerprint(df, "left,right", separator="\x01")
    assert custom_separator_df.select(COMPOSITE_KEY).distinct().count() == 2


def test_rejects_unknown_key_column():
    with pytest.raises(AnalysisException, match="absent"):
        with_fingerprint(make_dataframe([], name="string"), "absent")
