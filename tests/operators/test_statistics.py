from random import Random

import pytest
from pyspark.sql import functions as F

from pairgauge.operators.isotonic import fit_isotonic_rates
from pairgauge.operators.itemsets import compute_subset_supports
from tests.support.compare import index_by_key
from tests.support.rows import make_dataframe


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("slope, fan_in", [(1, 64), (1, 2), (-1, 3)])
def test_isotonic_rates_match_min_max_formula(slope, fan_in):
    rng = Random(4)
    trials = [rng.randint(1, 6) for _ in range(60)]
    probabilities = [0.5 + slope * (x - 30) / 80 for x in range(60)]
    successes = [
        sum(rng.random() < p for _ in range(n)) for p, n in zip(probabilities, trials)
    ]

    def compute_pooled_rate(start, end):
        return sum(successes[start : end + 1]) / sum(trials[start : end + 1])

    expected = {
        x: max(
            min(compute_pooled_rate(start, end) for end in range(x, 60))
            for start in range(x + 1)
        )
        for x in range(60)
    }
    points_df = make_dataframe(
        zip(range(60), successes, trials), x="double", yes="bigint", n="bigint"
    )
    fitted_df = fit_isotonic_rates(points_df, "x", "yes", "n", "rate", fan_in)
    assert index_by_key(fitted_df, "x", "rate") == pytest.approx(expected)


def test_subset_supports_match_brute_force_counts():
    rng = Random(5)
    masks = [rng.getrandbits(8) & rng.getrandbits(8) for _ in range(200)]
    df = make_dataframe([(mask,) for mask in masks], mask="int")
    flags = [F.col("mask").bitwiseAND(1 << bit) > 0 for bit in range(8)]
    counts = {
        subset: sum(mask & subset == subset for mask in masks) for subset in range(256)
    }
    assert index_by_key(compute_subset_supports(df, flags), "subset", "support") == {
        subset: count for subset, count in counts.items() if count
    }
