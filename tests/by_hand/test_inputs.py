from math import nan

from pairgauge.schema import KEYS
from tests.support.rows import make_pair


def test_duplicate_pairs(expect):
    tables = {
        "er_pairs": [
            make_pair("a", "t"),
            make_pair("a", "t", row_id=1),
            make_pair("a", "t", er_rank=None),
        ],
        "reviewed_pairs": [
            make_pair("b", "t", human_review=review) for review in ("match", "No match")
        ]
        + [make_pair(None, "t")] * 2,
    }
    expected = [
        ("er", "a", "t", 3, 2, 2, 3, True, False),
        ("truth", "b", "t", 2, 2, 1, 2, False, True),
    ]
    expect("duplicate_pairs", tables, "", expected)


def test_key_collisions(expect):
    tables = {
        "er_pairs": [
            make_pair("a-b", "c"),
            make_pair("a-b", "c"),
            make_pair(None, "c"),
            make_pair("", "c"),
        ],
        "reviewed_pairs": [make_pair("a", "b-c"), make_pair("alone", "c")],
    }
    expected = [
        ("a-b", "c", "a-b-c", 2, 2, 0),
        ("a", "b-c", "a-b-c", 2, 0, 1),
        (None, "c", "-c", 2, 1, 0),
        ("", "c", "-c", 2, 1, 0),
    ]
    expect("key_collisions", tables, "", expected)


def test_rank_audit_expects_same_rank_for_tied_scores(expect):
    candidates = {
        "t": (0.9, 1),
        "u": (0.9, 2),
        "v": (0.5, None),
        "w": (0.4, 4),
        "x": (nan, 9),
    }
    er_rows = [
        make_pair("s", key, er_score=score, er_rank=rank)
        for key, (score, rank) in candidates.items()
    ]
    expected = [("s", "u", 0.9, 2, 1, 4, True), ("s", "v", 0.5, None, 3, 4, False)]
    expect("rank_audit", {"er_pairs": er_rows}, "", expected)


def test_conflicts_ignore_null_and_break_ties_by_value(expect):
    er_rows = [
        make_pair("s", key, source_city=city)
        for key, city in zip("tuv", ["elmby", "Elmby", None])
    ]
    expected = [("source", "s", "source_city", 2, 2, "Elmby", 1)]
    expect("record_conflicts", {"er_pairs": er_rows}, "", expected)


def test_exception_pair_audit(expect):
    tables = {
        "er_pairs": [make_pair("a", "t"), make_pair("b", "t"), make_pair(None, "t")],
        "reviewed_pairs": [make_pair("a", "t")],
        "exception_pairs": [
            dict(zip(KEYS, (source, "t"))) for source in ("a", "a", "b", None)
        ],
    }
    expected = [
        ("a", "t", 2, True, True, "NOT Matched", "FP", "TP"),
        ("b", "t", 1, True, False, None, None, None),
        (None, "t", 1, False, False, None, None, None),
    ]
    expect("exception_pair_audit", tables, "", expected)


def test_input_profile(expect):
    values = [("é😀", 0.0), ("", -0.0), (None, nan), ("é😀", 0.5)]
    er_rows = [
        make_pair("s", "t", source_city=city, er_score=score) for city, score in values
    ]
    expected = [
        ("er", "source_city", 4, 1, 1, 0, 2, 2, None, None),
        ("er", "er_score", 4, 0, 0, 1, 3, None, 0.0, 0.5),
    ]
    predicate = "side = 'er' AND column_name IN ('source_city', 'er_score')"
    expect(
        "input_profile",
        {"er_pairs": er_rows, "reviewed_pairs": []},
        "",
        expected,
        predicate,
    )


def test_flags_scores_inconsistent_with_component_sum(expect):
    er_rows = [
        make_pair("right", "t", er_score=0.66),
        make_pair("percent", "t", er_score=58.0, city_score=None),
        make_pair("above", "t", er_score=0.9),
        make_pair("below", "t", er_score=0.6),
        make_pair("absent", "t", er_score=None),
    ]
    expected = [
        ("percent", 0.58, "percent_scale", True),
        ("above", 0.66, "above_sum", False),
        ("below", 0.66, "below_sum", True),
        ("absent", 0.66, "not_finite", True),
    ]
    columns = "source_primary_key component_sum fault status_changes"
    expect("score_sum_audit", {"er_pairs": er_rows}, columns, expected)
