from itertools import product
from random import Random

import pytest

from pairgauge.operators.fuzzy import find_fuzzy_matches
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.rows import make_dataframe

LETTERS = "ab 𠮷"


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def apply_random_edits(rng, text):
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *LETTERS])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("few", [0, 3, 1000])
def test_fuzzy_join_matches_brute_force(few):
    rng = Random(3)
    index = {
        (length % 6, "".join(rng.choices(LETTERS, k=length)))
        for length in [*range(20), 45]
        for _ in range(4)
    }
    probes = {
        (block, apply_random_edits(rng, text))
        for block, text in sorted(index)
        for _ in range(16)
    }
    expected = [
        (block, probe, text, distance)
        for (block, probe), (index_block, text) in product(probes, index)
        if block == index_block and (distance := edit_distance(probe, text)) <= 2
    ]
    rows = [(*row, True) for row in probes] + [(*row, False) for row in index]
    texts_df = make_dataframe(rows, block="int", text="string", is_probe="boolean")
    assert len(expected) > 500
    assert_same_rows(
        to_sorted_tuples(find_fuzzy_matches(texts_df, ["block"], few)), expected
    )
