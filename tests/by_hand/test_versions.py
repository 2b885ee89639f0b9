from datetime import date

from pairgauge.schema import KEYS
from tests.support.rows import delete, make_pair, upsert


def test_regressions(expect):
    tables = {
        "er_pairs": [
            make_pair("fix", "t", er_rank=2),
            *(make_pair(source, "t") for source in ("break", "drop", "new")),
        ],
        "er_rerun": [
            *(make_pair(source, "t") for source in ("fix", "add")),
            *(make_pair(source, "t", er_score=None) for source in ("break", "new")),
        ],
        "reviewed_pairs": [
            make_pair(source, "t") for source in ("fix", "break", "drop", "add")
        ],
    }
    expected = [
        ("fix", "FN", "TP", "fixed"),
        ("break", "TP", "FN", "broken"),
        ("drop", "TP", None, "dropped"),
        ("add", None, "TP", "added"),
        ("new", None, None, "unjudged"),
    ]
    expect(
        "rerun_regressions",
        tables,
        "source_primary_key class_before class_after effect",
        expected,
    )


def test_score_drift_groups_tied_scores(expect):
    def make_scored_pairs(*scores):
        return [
            make_pair(f"s{i}", "t", er_score=score) for i, score in enumerate(scores)
        ]

    tables = {
        "er_pairs": [
            *make_scored_pairs(0.1, 0.5, 0.5, 0.9, None),
            make_pair("w", "t", feed="web"),
        ],
        "er_rerun": make_scored_pairs(0.5, 0.9),
    }
    expected = [
        (None, "er_score", 4, 2, 0.5, 0.7, 0.25),
        ("web", "er_score", 1, 0, 0.9, None, None),
    ]
    expect("score_drift", tables, "", expected, "score_name = 'er_score'")


def test_validates_rerun_with_stricter_config(expect):
    low_scores = {"er_score": 0.82, "city_score": 0.0}
    tables = {
        "er_rerun": [
            make_pair("a", "t", **low_scores),
            make_pair("b", "t", source_city=None),
            make_pair("x", "t"),
        ],
        "reviewed_pairs": [
            make_pair("a", "t", er_score=0.82),
            make_pair("b", "t"),
            make_pair("b", "t"),
        ],
        "exception_pairs": [dict(zip(KEYS, "bt"))],
    }
    expected = [
        ("a", "FN", "1" * 21, 0, "NA", "Match"),
        ("b", "TP", "111111110111111111111", 4, "Other columns mismatch", "Mismatch"),
        ("x", None, "0" * 21, 100, "Extra Record in ER Output", "Mismatch"),
    ]
    columns = "error_matrix mismatches_code mismatch_deviation mismatch_type validation_status"
    expect(
        "validation_custom_config", tables, f"source_primary_key {columns}", expected
    )


def test_accuracy_is_restated_by_change_timestamp(expect):
    tables = {
        "er_pairs": [
            make_pair("a", "t"),
            make_pair("b", "t"),
            make_pair("c", "t", er_rank=2),
        ],
        "reviewed_pairs": [make_pair("a", "t"), make_pair("b", "t")],
        "review_changes": [
            upsert("c", "t", 50),
            upsert("b", "t", 50),
            delete("b", "t", 50),
            upsert("a", "t", 1, er_rank=2),
            upsert(None, "t", 30),
        ],
    }
    expected = [
        (date(2025, 3, 1), 1, 1, 1, 0, 0, 2 / 3),
        (date(2025, 3, 3), 3, 0, 1, 1, 0, 0.0),
    ]
    expect("accuracy_restated", tables, "day changes tp fp fn tn f1", expected)
