from datetime import date
from math import inf, nan

from pyspark.sql import functions as F

from pairgauge.functions.names import has_common_fragment, has_common_word
from pairgauge.functions.values import is_finite, utc_day, utc_week, review_verdict
from tests.support.compare import index_by_key, to_sorted_tuples
from tests.support.rows import at, make_dataframe


def test_detects_common_name_fragments_and_words():
    expected = {
        ("quill-marsh", "marsh"): (True, True),
        ("quill", "marsh"): (False, False),
        ("Quill", "Marsh"): (True, False),
        ("QUILL", "quill"): (False, True),
        ("josé", "josè"): (True, False),
        ("𠮷田 花", "𠮷田"): (True, True),
        ("", ""): (True, False),
        ("ada", None): (False, False),
        (None, None): (False, False),
    }
    name_cols = F.col("a"), F.col("b")
    df = make_dataframe(expected, a="string", b="string")
    actual = to_sorted_tuples(
        df.select("*", has_common_fragment(*name_cols), has_common_word(*name_cols))
    )
    assert {row[:2]: row[2:] for row in actual} == expected


def test_review_verdict_normalizes_only_case_and_surrounding_spaces():
    expected = {
        " Match ": "match",
        "NO MATCH": "no match",
        "\tmatch": None,
        "": None,
        None: None,
    }
    df = make_dataframe([(review,) for review in expected], human_review="string")
    assert (
        index_by_key(
            df.withColumn("verdict", review_verdict()), "human_review", "verdict"
        )
        == expected
    )


def test_is_finite_rejects_null_nan_and_infinity():
    df = make_dataframe(
        [(value,) for value in (None, nan, inf, -inf, -1e308, 0.0)], x="double"
    )
    assert to_sorted_tuples(df.where(is_finite(F.col("x")))) == [(-1e308,), (0.0,)]
    assert df.where(~is_finite(F.col("x"))).count() == 4


def test_days_and_weeks_are_utc_in_any_session_time_zone(configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    df = make_dataframe(
        [(at(days=2, microseconds=-1),), (at(days=2),)], time="timestamp"
    )
    assert to_sorted_tuples(df.select(utc_day("time"), utc_week("time"))) == [
        (date(2025, 3, 2), date(2025, 2, 24)),
        (date(2025, 3, 3), date(2025, 3, 3)),
    ]
