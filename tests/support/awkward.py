"""Generate synthetic input tables with a high frequency of edge cases.

Values are drawn from small pools, so duplicates, ties, nulls, key collisions, cycles and scores
exactly at a threshold all occur many times in a few hundred rows.
"""

from dataclasses import asdict
from math import inf, nan
from random import Random

from pairgauge import schema
from pairgauge.config import STANDARD_RULE
from tests.support.rows import at, make_pair

RECORD_KEYS = [f"r{i}" for i in range(150)]
EDGE_CASE_KEYS = [None, "", "a", "a-b", "b-c", "c", "-", "R1", " r1", "r2 ", "𠮷", "ﬁ"]
ENTITY_IDS = [None, "", *(f"E{i}" for i in range(24))]
TEXTS = [
    None,
    "",
    " ",
    "null",
    "ada",
    "Ada",
    "ADA",
    " ada",
    "a da",
    "adda",
    "ida",
    "quill",
    "marsh",
    "Quill-Marsh",
    "quill-",
    "-ada",
    "josé",
    "jose\u0301",
    "\u00a0ada",
    "𠮷田",
    "吉田",
    "007",
    'c/o "x", 1\\2',
    "two\nlines",
    "two\r\nlines",
    "long " * 900,
]
NUMBERS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    -1.0,
    5e-4,
    0.11999999731779099,
    0.14,
    87.0,
    1.25e7,
]
OVERALL_SCORES = [0.3, 0.6, 0.61, 0.7, 0.8, 0.8000001, 0.84, 0.85, 0.9, 1.0]
RANKS = [None, 0, 1, 1, 1, 1, 1, 1, 1, 2, 3, 7]
REVIEWS = [
    None,
    "",
    "unsure",
    "match",
    "match",
    " MATCH ",
    "no match",
    "No Match",
    "\tmatch",
]
FEEDS = [None, "", "crm", "crm", "crm", "web"]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table except the raw delivery lines, keyed by table name."""
    rng = Random(seed)
    pairs = [_perturb_values(rng, _generate_candidate_pair(rng)) for _ in range(330)]
    hot_pairs = rng.sample(pairs, 4)

    def generate_versions(count: int) -> list[dict]:
        sampled_pairs = rng.choices(pairs, k=count) + rng.choices(
            hot_pairs, k=count // 4
        )
        return [_perturb_values(rng, row) for row in sampled_pairs]

    def simulate_ingestion(rows: list[dict], id_column: str) -> list[dict]:
        ids = rng.sample(range(-50, 5000), len(rows))
        rows_with_ids = [row | {id_column: row_id} for row, row_id in zip(rows, ids)]
        rows_with_duplicates = rows_with_ids + rng.choices(
            rows_with_ids, k=len(rows) // 10
        )
        return rng.sample(rows_with_duplicates, len(rows_with_duplicates))

    def generate_scored_pairs() -> list[dict]:
        rows = [
            row
            | {"feed": rng.choice(FEEDS), "scored_at": _random_timestamp_or_null(rng)}
            for row in generate_versions(450)
        ]
        return simulate_ingestion(rows, "row_id")

    reviews = [
        _perturb_keys(rng, row)
        | {
            "human_review": rng.choice(REVIEWS),
            "reviewed_at": _random_timestamp_or_null(rng),
        }
        for row in generate_versions(450)
    ]
    changes = [
        row
        | {
            "change_type": rng.choice(
                [*["upsert"] * 6, "delete", "delete", "UPSERT", None]
            ),
            "changed_at": _random_timestamp(rng),
            "human_review": rng.choice(REVIEWS[3:6]),
        }
        for row in generate_versions(200)
    ]
    merges = [
        {
            "merge_id": merge_id,
            "old_entity_id": rng.choice(ENTITY_IDS),
            "new_entity_id": rng.choice(ENTITY_IDS),
            "merged_at": at(days=rng.randrange(3)),
        }
        for merge_id in range(36)
    ]
    rule_sets = [
        {"rule_set": f"trial_{i}"}
        | {
            name: value * rng.choice([1, 1, 1, 0, 0.75, 1.3])
            for name, value in asdict(STANDARD_RULE).items()
        }
        for i in range(6)
    ]
    return {
        schema.ER_TABLE: generate_scored_pairs(),
        schema.RERUN_TABLE: generate_scored_pairs(),
        schema.TRUTH_TABLE: simulate_ingestion(reviews, "row_id"),
        schema.CHANGE_TABLE: simulate_ingestion(changes, "change_id"),
        schema.EXCEPTION_TABLE: rng.choices(pairs, k=70),
        schema.MERGE_TABLE: merges,
        schema.RULE_SET_TABLE: rule_sets,
    }


def _generate_candidate_pair(rng: Random) -> dict:
    key_pool = EDGE_CASE_KEYS if rng.random() < 0.3 else RECORD_KEYS
    target = "hub" if rng.random() < 0.25 else rng.choice(key_pool)
    return make_pair(
        rng.choice(key_pool),
        target,
        target_entity_id=rng.choice(ENTITY_IDS),
        er_score=rng.choice(OVERALL_SCORES),
        er_rank=rng.choice(RANKS),
    )


def _perturb_values(rng: Random, row: dict) -> dict:
    """Copy the row, possibly replacing a few values or swapping a first and last name."""
    type_pools = {"string": TEXTS, "double": NUMBERS, "int": RANKS}
    oversampled_columns = [*schema.NAME_COLUMNS, schema.ENTITY_ID, "er_score"] * 4
    row = dict(row)
    for name in rng.sample(
        [*schema.VALUE_COLUMNS, *oversampled_columns], rng.choice([0, 0, 1, 2, 4])
    ):
        column_pools = {
            schema.ENTITY_ID: ENTITY_IDS,
            "er_score": NUMBERS + OVERALL_SCORES,
        }
        row[name] = rng.choice(
            column_pools.get(name, type_pools[schema.PAIR_TYPES[name]])
        )
    if rng.random() < 0.05:
        role = rng.choice(["source", "target"])
        first_name_col = f"{role}_first_name"
        last_name_col = f"{role}_last_name"
        row[first_name_col], row[last_name_col] = (
            row[last_name_col],
            row[first_name_col],
        )
    return row


def _perturb_keys(rng: Random, row: dict) -> dict:
    source, target = (row[key] for key in schema.KEYS)
    variants = [
        (target, source),
        (f" {source}".upper(), target),
        (f"new {source}", target),
    ]
    return (
        row | dict(zip(schema.KEYS, rng.choice(variants)))
        if rng.random() < 0.15
        else row
    )


def _random_timestamp(rng: Random):
    """Return a timestamp within 1 microsecond of a 12-hour mark to test day and window boundaries."""
    return at(hours=12 * rng.randrange(20), microseconds=rng.choice([0, 0, 0, -1, 1]))


def _random_timestamp_or_null(rng: Random):
    return None if rng.random() < 0.05 else _random_timestamp(rng)
