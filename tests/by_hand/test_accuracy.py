from datetime import date

from pairgauge.schema import THRESHOLDS
from tests.support.rows import at, make_pair

# a is a TP, b is an FP with the same score, c and e are FNs, d is a TN; x is extra and m is missing.
TABLES = {
    "er_pairs": [
        make_pair("a", "t", er_score=0.1, feed="superseded"),
        make_pair("a", "t", feed="web", scored_at=at()),
        make_pair("b", "t", feed="web", scored_at=at(hours=23), source_state="ZZ"),
        make_pair("c", "t", feed="web", scored_at=at(days=6), er_score=0.5, er_rank=3),
        make_pair("d", "t", feed=None, scored_at=at(days=7), er_score=0.3),
        make_pair("e", "t", feed="web", scored_at=at(days=7), er_score=None),
        make_pair("x", "t", feed="web"),
    ],
    "reviewed_pairs": [
        make_pair("a", "t", human_review="match"),
        make_pair("b", "t", human_review=" No Match ", er_rank=2),
        make_pair("c", "t", human_review="MATCH"),
        make_pair("d", "t", human_review="no match", er_rank=2),
        make_pair("e", "t", human_review="unsure"),
        make_pair("m", "t", human_review="match"),
    ],
}


def test_accuracy_summary(expect):
    expected_row = (1, 1, 2, 1, 1, 1, 1 / 2, 1 / 3, 2 / 5, 2 / 5, 1 / 4, -1 / 6)
    expect("accuracy_summary", TABLES, "", [expected_row])


def test_accuracy_by_segment(expect):
    expected = [
        ("all", None, None, 1, 1, 2, 1),
        ("state", None, "zz", 1, 1, 2, 1),
        ("feed", "web", None, 1, 1, 2, 0),
        ("feed", None, None, 0, 0, 0, 1),
        ("feed_state", "web", "zz", 1, 1, 2, 0),
        ("feed_state", None, "zz", 0, 0, 0, 1),
    ]
    expect("accuracy_by_segment", TABLES, "level feed state tp fp fn tn", expected)


def test_accuracy_trend_uses_seven_day_rolling_window(expect):
    expected = [
        ("web", date(2025, 3, 1), 2, 1.0),
        ("web", date(2025, 3, 7), 3, 0.5),
        ("web", date(2025, 3, 8), 2, 0.0),
        (None, date(2025, 3, 8), 1, None),
    ]
    expect("accuracy_trend", TABLES, "feed day week_pairs week_recall", expected)


def test_precision_recall_curve_groups_tied_scores(expect):
    expected = [(0.3, 2, 2, 0, 0), (0.5, 2, 1, 0, 1), (0.9, 1, 1, 1, 1)]
    expect("precision_recall_curve", TABLES, "cutoff tp fp fn tn", expected)


def test_score_separation_gives_ties_half_credit(expect):
    expected = [
        ("er_score", 2, 2, 2.5 / 4, (1 / 2 + 2 / 3) / 2),
        ("city_score", 2, 2, 0.5, 0.5),
    ]
    expect(
        "score_separation",
        TABLES,
        "",
        expected,
        "score_name IN ('er_score', 'city_score')",
    )


def test_recall_at_rank(expect):
    expected = [(k, 3, 1, 1, 1 / 3, 1 / 3) for k in (1, 2)]
    expected += [(k, 3, 1, 2, 2 / 3, 4 / 9) for k in (3, 5, 10)]
    expect("recall_at_rank", TABLES, "", expected)


def test_human_review_agreement(expect):
    expected = [
        ("match_status_er", 1, 1, 1, 1, 1, 0.5, 0.0),
        ("match_status_manual", 2, 2, 0, 0, 1, 1.0, 1.0),
    ]
    expect("human_review_agreement", TABLES, "", expected)


def test_rule_failure_reasons(expect):
    expected = [
        ("er_score_threshold", 2, 1, 1, 1),
        ("er_score_min", 2, 1, 1, 1),
        ("er_rank", 1, 0, 0, 0),
    ]
    expect("rule_failure_reasons", TABLES, "", expected, "fn_failing + fp_added > 0")


def test_rule_sets_with_equal_f1_share_rank(expect):
    standard_thresholds = dict(
        zip(THRESHOLDS, (0.8, 0.6, 0.12, 0.12, 0.02, 0.08, 0.14, 0.05, 0.11))
    )
    rule_sets = [
        standard_thresholds | {"rule_set": name} for name in ("standard", "twin")
    ]
    rule_sets.append(
        standard_thresholds | {"rule_set": "lenient", "er_score_threshold": 0.3}
    )
    expected = [
        ("standard", 1, 2 / 5, 0, 1),
        ("twin", 1, 2 / 5, 0, 1),
        ("lenient", 2, 1 / 3, 1, 3),
    ]
    tables = TABLES | {"rule_sets": rule_sets}
    expect("rule_set_comparison", tables, "rule_set fp f1 changed f1_rank", expected)


def test_review_coverage(expect):
    expected = [
        ("web", "Matched", 9, 3, 2, 1, 2 / 3, 0.5, 0.5),
        ("web", "NOT Matched", 5, 1, 1, 1, 1.0, 1.0, 0.0),
        ("web", "NOT Matched", None, 1, 1, 1, 1.0, 1.0, 0.0),
        (None, "NOT Matched", 3, 1, 1, 0, 1.0, 0.0, 0.0),
    ]
    expect("review_coverage", TABLES, "", expected)
