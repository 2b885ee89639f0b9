from pairgauge.schema import MERGE_TYPES
from tests.support.rows import at, make_pair


def make_entity_pairs(entity_ids):
    return [
        make_pair(f"s{i}", "t", target_entity_id=entity_id)
        for i, entity_id in enumerate(entity_ids)
    ]


GROUPED_TABLES = {
    "er_pairs": [
        *make_entity_pairs([*"AAABB", None]),
        make_pair("s0", "u", target_entity_id="loses the tie"),
    ],
    "reviewed_pairs": make_entity_pairs("XXYYYX"),
}
CHAINED_TABLES = {
    "er_pairs": [make_pair(*keys) for keys in ("ab", "cb", "cd", "de")],
    "reviewed_pairs": [
        make_pair("a", "b", human_review="match"),
        make_pair("c", "d", human_review="no match", er_rank=2),
        make_pair("a", "e", human_review="no match", er_rank=2),
        make_pair("x", "a", human_review="match"),
    ],
}
MERGES = [
    dict(zip(MERGE_TYPES, (i, *entity_ids, at())))
    for i, entity_ids in enumerate(["AZ", "AB", "BC", "PQ", "QP", "SS", (None, "C")])
]


def test_entity_assignments(expect):
    expected = [
        ("s0", "A", "X", 2, 1, "different"),
        ("s5", None, "X", 0, 1, "only_truth"),
    ]
    expect(
        "entity_assignments",
        GROUPED_TABLES,
        "",
        expected,
        "source_primary_key IN ('s0', 's5')",
    )


def test_cluster_metrics(expect):
    expect(
        "entity_cluster_metrics",
        GROUPED_TABLES,
        "",
        [(5, 4, 4, 2, 0.5, 0.5, 11 / 15, 11 / 15, 1 / 6)],
    )


def test_splits_and_merges(expect):
    expected = [("split", "Y", 3, 2, "B", 1), ("merge", "A", 3, 2, "X", 1)]
    expect("entity_splits_and_merges", GROUPED_TABLES, "", expected)


def test_linked_record_clusters(expect):
    expected = [
        *(("er", key, "a", 5) for key in "abcde"),
        *(("truth", key, "a", 3) for key in "abx"),
    ]
    expect("linked_record_clusters", CHAINED_TABLES, "", expected)


def test_transitive_errors(expect):
    expected = [
        ("c", "d", "wrongly_together", True, 5, 5),
        ("a", "e", "wrongly_together", False, 5, 5),
        ("x", "a", "wrongly_apart", False, 1, 5),
    ]
    expect("transitive_errors", CHAINED_TABLES, "", expected)


def test_false_positive_link_merges_two_clusters(expect):
    expect("false_link_bridges", CHAINED_TABLES, "", [("c", "d", 5, True, 3, 2)])
    expect("worst_entities", CHAINED_TABLES, "", [(1, "E1", 2, 2, 1, 0, 1.0)])


def test_surviving_ids_use_last_merge_on_timestamp_tie(expect):
    expected = [
        ("A", "C", 2, False),
        ("B", "C", 1, False),
        *((key, None, None, True) for key in "PQ"),
    ]
    expect("surviving_entity_ids", {"entity_merges": MERGES}, "", expected)


def test_entity_mismatch_causes(expect):
    tables = {
        "er_pairs": make_entity_pairs(["A", "P", "S", None, None]),
        "reviewed_pairs": make_entity_pairs(["B", "C", "C", "C", None]),
        "entity_merges": MERGES,
    }
    expected = [
        ("A", "merged"),
        ("P", "merge_cycle"),
        ("S", "different_entity"),
        (None, "absent_id"),
    ]
    expect("entity_mismatch_causes", tables, "er_entity_id cause", expected)
