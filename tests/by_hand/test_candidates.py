from tests.support.rows import make_pair


def test_blocking_key_quality(expect):
    tables = {
        "er_pairs": [make_pair("a", "t")],
        "reviewed_pairs": [
            make_pair("a", "t", human_review="match", source_city="superseded"),
            make_pair(
                "a", "u", human_review="no match", source_city="ELM BY", target_city=" "
            ),
            make_pair("b", "t", human_review="match"),
            make_pair("c", "u", human_review="match", source_city=" ", target_city=" "),
        ],
    }
    expected = [
        ("state", 6, 3, 2, 1.0, 0.0),
        ("city,state", 2, 2, 1, 2 / 3, 2 / 3),
        ("last_name", 0, 0, 0, 0.0, 1.0),
    ]
    predicate = "blocking_key IN ('state', 'city,state', 'last_name')"
    expect("blocking_key_quality", tables, "", expected, predicate)


def test_finds_similar_pairs_missing_from_candidates(expect):
    null_first_names = {"target_first_name": None, "source_first_name": None}
    tables = {
        "er_pairs": [
            make_pair("u", "a", **null_first_names),
            make_pair("a", "t"),
            make_pair("b", "u", source_first_name="Mary ADA", source_city=None),
            make_pair("c", "v", source_postal_code="", target_entity_id=None),
        ],
        "reviewed_pairs": [make_pair("b", "t", human_review=" Match")],
    }
    expected = [
        ("b", "t", "E1", 3, True, "match"),
        ("a", "v", None, 5, False, None),
        ("b", "v", None, 3, False, None),
    ]
    expect("unproposed_matches", tables, "", expected)
