from math import nan

from pairgauge import MatchRule
from pairgauge.functions.rule import is_match
from pairgauge.schema import COMPONENT_SCORES, SOURCE_KEY
from tests.support.compare import index_by_key
from tests.support.rows import er_table, make_pair

NULL_COMPONENT_SCORES = dict.fromkeys(COMPONENT_SCORES[:-1])


def evaluate_cases(cases, rule=MatchRule()):
    pairs_df = er_table(
        *(make_pair(name, "t", **overrides) for name, overrides in cases.items())
    )
    return index_by_key(
        pairs_df.withColumn("accepted", is_match(rule)), SOURCE_KEY, "accepted"
    )


def test_accepted_pairs():
    cases = {
        "high score alone": {"er_score": 0.8, **NULL_COMPONENT_SCORES},
        "middling score with components on their thresholds": {"er_score": 0.61},
        "NaN as the overall score": {"er_score": nan, **NULL_COMPONENT_SCORES},
        "NaN as a component": {"er_score": 0.7, "city_score": nan, "suffix_score": nan},
    }
    assert evaluate_cases(cases) == dict.fromkeys(cases, True)


def test_rejected_pairs():
    cases = {
        "second rank": {"er_rank": 2},
        "no rank": {"er_rank": None},
        "no score": {"er_score": None},
        "zero suffix score": {"suffix_score": 0.0},
        "score on the minimum": {"er_score": 0.6},
        "address on its threshold": {"er_score": 0.7, "address_line_score": 0.14},
        "rounded to 32 bits": {
            "er_score": 0.7,
            "first_name_score": 0.11999999731779099,
        },
        **{f"no {name}": {"er_score": 0.79, name: None} for name in COMPONENT_SCORES},
    }
    assert evaluate_cases(cases) == dict.fromkeys(cases, False)


def test_thresholds_can_be_overridden():
    cases = {"below": {"er_score": 0.84}, "on": {"er_score": 0.85}}
    rule = MatchRule(er_score_threshold=0.85, city_score=0.09)
    assert evaluate_cases(cases, rule) == {"below": False, "on": True}
