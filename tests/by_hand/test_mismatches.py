from tests.support.rows import make_pair

MISMATCH_TABLES = {
    "er_pairs": [
        make_pair("a", "t", source_city=None, source_state="Z Z", er_score=0.5),
        make_pair("b", "t", source_city="elmbie", source_state="qqq", er_score=1.0),
        make_pair("c", "t", er_score=0.9000001),
        make_pair("d", "t", er_score=None),
        make_pair("e", "t"),
    ],
    "reviewed_pairs": [make_pair(source, "t") for source in "abcde"],
}


def test_classifies_cell_differences(expect):
    expected = [
        ("a", "source_city", "absent_in_er"),
        ("a", "source_state", "case_or_space"),
        ("b", "source_city", "near"),
        ("b", "source_state", "other"),
    ]
    expect(
        "cell_differences",
        MISMATCH_TABLES,
        "source_primary_key column_name kind",
        expected,
    )


def test_column_mismatch_rates(expect):
    expected = [
        ("source_city", 5, 2, 1, 0, 0.4, 1, 0.5, 1 / 3),
        ("source_state", 5, 2, 0, 0, 0.4, 1, 0.5, 1 / 3),
        ("er_score", 5, 4, 1, 0, 0.8, 2, 0.5, 0.0),
    ]
    expect("column_mismatch_rates", MISMATCH_TABLES, "", expected, "differing > 0")


def test_score_deltas(expect):
    expected_row = ("er_score", 1, 1, 1, 1, 1, 0.25, 0.25, 0.4)
    expect("score_deltas", MISMATCH_TABLES, "", [expected_row], "identical < 5")


def test_mismatch_patterns_break_frequency_ties_by_code(expect):
    expected = [
        ("source_city,source_state,er_score", 2, 1, 1, 0.5, "a"),
        ("er_score", 2, 1, 2, 1.0, "c"),
    ]
    columns = "mismatches_columns pairs errors pattern_rank cumulative_share example_source_key"
    expect("mismatch_patterns", MISMATCH_TABLES, columns, expected)


def test_frequent_mismatch_sets(expect):
    expect(
        "frequent_mismatch_sets",
        MISMATCH_TABLES,
        "",
        [("source_city,source_state", 2, 2, 2.5)],
    )


def test_orphan_causes(expect):
    tables = {
        "er_pairs": [
            *(
                make_pair(*keys)
                for keys in (("k", "t1"), ("p", "q"), ("both", "t3"), ("both", "t4"))
            ),
            *(
                make_pair(source, "t2", source_suffix=None)
                for source in ("new1", "new2")
            ),
        ],
        "reviewed_pairs": [
            *(
                make_pair(*keys)
                for keys in ((" K", "t1"), ("q", "p"), ("both", "t3"), ("gone", "t5"))
            ),
            make_pair("old", "t2", source_suffix=None),
        ],
    }
    expected = [
        ("k", "extra", "key_format", 1),
        (" K", "missing", "key_format", 1),
        ("p", "extra", "reversed", 1),
        ("q", "missing", "reversed", 1),
        ("new1", "extra", "rekeyed", 1),
        ("new2", "extra", "rekeyed", 1),
        ("old", "missing", "rekeyed", 2),
        ("both", "extra", "other_candidates", 0),
        ("gone", "missing", "source_absent", 0),
    ]
    expect("orphan_causes", tables, "source_primary_key side cause fits", expected)


def test_orphan_fuzzy_links_break_distance_ties_by_key(expect):
    first_names = {"w": "adelaide", "x": "adaxy", "y": "EDA", "z": "ad", "v": None}
    tables = {
        "er_pairs": [
            make_pair(key, "t", source_first_name=name)
            for key, name in first_names.items()
        ],
        "reviewed_pairs": [make_pair("old", "t")],
    }
    expect("orphan_fuzzy_links", tables, "", [("old", "t", "y", 1, 3)])
