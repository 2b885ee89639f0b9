from random import Random

from pairgauge import pair_up
from pairgauge.catalog import QUERIES
from pairgauge.plans.mismatches.root_causes import UNEXPLAINED, find_root_causes
from pairgauge.schema import KEYS, SOURCE_KEY, TEXT_VALUE_COLUMNS
from tests.support.compare import index_by_key, run_sql_definition, to_sorted_tuples
from tests.support.rows import at, er_table, make_pair, truth_table


def get_root_causes(faults, pairs_per_fault):
    """Inject faults among clean pairs and return the single root cause detected for each fault."""
    rng, truth_rows, er_rows = Random(7), [], []
    injected_faults = [
        name
        for name in faults
        for _ in range(pairs_per_fault.get(name, pairs_per_fault[None]))
    ]
    for i, fault in enumerate(injected_faults + ["sound"] * 1000):
        context = {
            "feed": rng.choice(["crm", "web", None]),
            "scored_at": at(days=i % 90),
        }
        truth_rows.append(make_pair(f"{fault} {i}", "t"))
        er_rows.append(truth_rows[-1] | context | faults.get(fault, {}))

    causes = find_root_causes(pair_up(er_table(*er_rows), truth_table(*truth_rows)))
    groups = {group.cause_id: group for group in causes.groups().collect()}
    cause_id_by_key = index_by_key(causes.members(), SOURCE_KEY, "cause_id")
    fault_causes = {
        (source_key.split()[0], cause_id)
        for source_key, cause_id in cause_id_by_key.items()
    }
    assert len(fault_causes) == len(groups) == len(faults)
    assert sum(group.pairs for group in groups.values()) == len(injected_faults)
    return {fault: groups[cause_id] for fault, cause_id in fault_causes}


def test_distinguishes_faults_in_same_column_by_type_feed_and_time():
    faults = {
        "zeros": {
            "source_postal_code": "1234",
            "er_score": 0.5,
            "feed": "web",
            "scored_at": at(),
        },
        "absent": {"source_postal_code": None, "er_score": 0.5},
        "case": {"source_first_name": "ADA", "source_last_name": "QUILL-MARSH"},
        "accent": {"target_first_name": "adá"},
        "percent": {"er_score": 90.0},
        "spring": {"source_city": "elm", "feed": None, "scored_at": at(days=10)},
        "summer": {"source_city": "elm", "feed": None, "scored_at": at(days=80)},
        "freak": {"target_entity_id": "unrelated"},
    }
    causes = get_root_causes(faults, {None: 60, "freak": 2})
    assert {fault: cause.root_symptom for fault, cause in causes.items()} == {
        "zeros": "source_postal_code:lost_zeros",
        "absent": "source_postal_code:absent_in_er",
        "case": "source_first_name:case_or_space",
        "accent": "target_first_name:accents",
        "percent": "er_score:percent_scaled",
        "spring": "source_city:cut_short",
        "summer": "source_city:cut_short",
        "freak": None,
    }
    zeros_cause = causes["zeros"]
    assert zeros_cause.symptoms == "er_score:lower,source_postal_code:lost_zeros"
    assert (
        zeros_cause.tied_to_feed,
        zeros_cause.main_feed,
        zeros_cause.error_rate,
    ) == (True, "web", 1)
    assert str(zeros_cause.first_week) == str(zeros_cause.main_week) == "2025-02-24"
    assert (causes["absent"].tied_to_feed, causes["absent"].first_week) == (False, None)
    assert causes["freak"].cause_id == UNEXPLAINED


def test_finds_one_root_cause_per_fault():
    fault_values = {"absent_in_er": None, "other": "unrelated"}
    faults = {
        f"{name}:{kind}": {name: fault_values[kind]}
        for name in TEXT_VALUE_COLUMNS
        for kind in fault_values
    }
    causes = get_root_causes(faults, {None: 6})
    assert len(causes) == 34
    assert all(cause.symptoms == fault for fault, cause in causes.items())


def test_each_mismatched_pair_is_listed_once_under_one_of_its_symptoms(
    spark, awkward_dir
):
    cells = run_sql_definition(awkward_dir, "compared_cells").to_pylist()
    mismatched_keys = {
        tuple(cell[key] for key in KEYS) for cell in cells if cell["differs"]
    }
    result_rows = to_sorted_tuples(QUERIES["root_cause_pairs"](spark, awkward_dir))
    assert [row[:2] for row in result_rows] == sorted(mismatched_keys)
    for *_, cause_id, root_symptom, symptoms in result_rows:
        assert (
            root_symptom is None
            if cause_id == UNEXPLAINED
            else root_symptom in symptoms.split(",")
        )


def test_empty_input_returns_no_root_causes(spark, empty_dir):
    assert QUERIES["mismatch_root_causes"](spark, empty_dir).collect() == []
