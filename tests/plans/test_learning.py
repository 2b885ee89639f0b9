from dataclasses import asdict
from hashlib import md5
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pairgauge import STANDARD_RULE, pair_up
from pairgauge.catalog import QUERIES
from pairgauge.plans.learning.folds import is_held_out
from pairgauge.plans.learning.match_model import (
    MatchModel,
    train_and_score_pairs,
    rank_suspect_labels,
)
from pairgauge.plans.learning.thresholds import tune_rule
from pairgauge.plans.pairs import get_latest_pair_rows, read_er_and_truth
from pairgauge.schema import COMPONENT_SCORES, KEYS, REVIEW, SOURCE_KEY, THRESHOLDS
from pairgauge.sources.tables import read_table
from tests.support.compare import (
    assert_same_rows,
    index_by_key,
    run_sql_definition,
    to_sorted_tuples,
)
from tests.support.rows import make_pair, truth_table


def load_labeled_pairs(data_dir):
    """Return the ER rows of labeled pairs, with their label and holdout flag."""
    rows = run_sql_definition(data_dir, "classed_pairs").to_pylist()
    pairs_pdf = pd.DataFrame(
        row["e"] | {"confirmed": row["t"]["confirmed"]} for row in rows
    )
    pairs_pdf["held_out"] = [
        md5(key.encode()).hexdigest() < "4" for key in pairs_pdf[SOURCE_KEY]
    ]
    return pairs_pdf.dropna(subset="confirmed").astype({"confirmed": bool})


def mask_holdout_labels(spark, data_dir, how):
    er, truth = read_er_and_truth(spark, data_dir)
    return pair_up(
        er, truth.withColumn(REVIEW, F.when(~is_held_out(), F.col(REVIEW))), how=how
    )


def test_model_outperforms_rule_on_holdout_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    scored_df = QUERIES["learned_match_model"](spark, sample_dir, str(tmp_path))
    pairs_pdf = load_labeled_pairs(sample_dir).merge(
        scored_df.toPandas(), on=[*KEYS, "held_out"]
    )
    holdout_pdf = pairs_pdf[pairs_pdf.held_out]
    assert len(holdout_pdf) >= 200
    brier_score = ((holdout_pdf.probability - holdout_pdf.confirmed) ** 2).mean()
    assert brier_score <= 0.8 * (holdout_pdf.is_matched != holdout_pdf.confirmed).mean()

    er, _ = read_er_and_truth(spark, sample_dir)
    rescored_df = MatchModel.load(spark, str(tmp_path)).score(get_latest_pair_rows(er))
    assert to_sorted_tuples(rescored_df, *KEYS, "probability") == to_sorted_tuples(
        scored_df, *KEYS, "probability"
    )


def test_edge_case_scores_yield_valid_probabilities_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    scored_rows = to_sorted_tuples(
        QUERIES["learned_match_model"](spark, awkward_dir), *KEYS, "probability"
    )
    masked_result = train_and_score_pairs(
        mask_holdout_labels(spark, awkward_dir, "left"), str(tmp_path)
    )
    assert all(0 <= probability <= 1 for *_, probability in scored_rows)
    assert_same_rows(to_sorted_tuples(masked_result, *KEYS, "probability"), scored_rows)


def compute_rule_f1(pairs, thresholds):
    """Compute the rule's F1 score with the given thresholds over (ER row, label) tuples."""

    def predict_match(row):
        def meets_threshold(name, threshold, strict=False):
            score = row[name]
            return score is not None and not (
                score <= threshold if strict else score < threshold
            )

        is_supported = meets_threshold(
            "er_score", thresholds["er_score_min"], True
        ) and all(
            meets_threshold(name, thresholds[name], name == "address_line_score")
            for name in THRESHOLDS[2:]
        )
        has_high_score = meets_threshold("er_score", thresholds["er_score_threshold"])
        return (
            row["er_rank"] == 1
            and meets_threshold("suffix_score", 0, True)
            and (has_high_score or is_supported)
        )

    accepted_labels = [label for row, label in pairs if predict_match(row)]
    return (
        2
        * sum(accepted_labels)
        / (len(accepted_labels) + sum(label for _, label in pairs))
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_tuned_thresholds_are_a_local_optimum_on_the_training_pairs(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    train_pairs, holdout_pairs = [], []
    for row in run_sql_definition(data_dir, "classed_pairs").to_pylist():
        if row["t"]["confirmed"] is not None:
            split = (
                holdout_pairs
                if md5(row[SOURCE_KEY].encode()).hexdigest() < "4"
                else train_pairs
            )
            split.append((row["e"], row["t"]["confirmed"]))

    tuned = QUERIES["learned_rule_thresholds"](spark, data_dir).first().asDict()

    for prefix, thresholds in (("", tuned), ("standard_", asdict(STANDARD_RULE))):
        assert tuned[f"{prefix}train_f1"] == pytest.approx(
            compute_rule_f1(train_pairs, thresholds)
        )
        assert tuned[f"{prefix}held_out_f1"] == pytest.approx(
            compute_rule_f1(holdout_pairs, thresholds)
        )
    for baseline_rule in [
        asdict(STANDARD_RULE),
        *read_table(spark, data_dir, "rule_sets").collect(),
    ]:
        assert compute_rule_f1(train_pairs, baseline_rule) <= tuned["train_f1"]
    for name in THRESHOLDS:
        assert 0 <= tuned[name] <= 1
        for perturbed_value in np.clip([tuned[name] - 0.01, tuned[name] + 0.01], 0, 1):
            assert (
                compute_rule_f1(train_pairs, tuned | {name: perturbed_value})
                <= tuned["train_f1"] + 0.001
            )


def test_tuning_ignores_holdout_labels(spark, small_dir):
    rule_sets = read_table(spark, small_dir, "rule_sets")
    masked_result = tune_rule(mask_holdout_labels(spark, small_dir, "inner"), rule_sets)
    unmasked_result = QUERIES["learned_rule_thresholds"](spark, small_dir)
    assert to_sorted_tuples(masked_result, *THRESHOLDS) == to_sorted_tuples(
        unmasked_result, *THRESHOLDS
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_calibration_matches_isotonic_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs_pdf = load_labeled_pairs(data_dir)
    score_stats = (
        pairs_pdf[np.isfinite(pairs_pdf.er_score)]
        .groupby("er_score")
        .confirmed.agg(["size", "sum"])
    )
    counts = score_stats["size"].to_numpy()
    matches = score_stats["sum"].to_numpy()
    # Max-min formula: fit[i] is the max over start <= i of the min over end >= i of the match rate in [start, end].
    fit = np.zeros(len(score_stats))
    for start in range(len(score_stats)):
        rates = matches[start:].cumsum() / counts[start:].cumsum()
        fit[start:] = np.maximum(fit[start:], np.minimum.accumulate(rates[::-1])[::-1])
    calibrated_df = QUERIES["learned_score_calibration"](spark, data_dir)
    assert_same_rows(
        to_sorted_tuples(calibrated_df), zip(score_stats.index, counts, matches, fit)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_agreement_weights_match_per_pair_em_estimates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    agreements = np.array(
        run_sql_definition(data_dir, "rule_tests")["passes"].to_pylist(), float
    )[:, 3:]
    match_prior, m, u = 0.3, 0.9, 0.1
    for _ in range(20):
        likelihood_ratio = (
            (u / m) ** agreements * ((1 - u) / (1 - m)) ** (1 - agreements)
        ).prod(axis=1)
        posterior = 1 / (1 + likelihood_ratio * (1 - match_prior) / match_prior)
        new_params = (
            posterior.mean(),
            np.average(agreements, 0, posterior),
            np.average(agreements, 0, 1 - posterior),
        )
        match_prior, m, u = (np.clip(value, 1e-6, 1 - 1e-6) for value in new_params)
    weights = np.log2(m / u), np.log2((1 - m) / (1 - u))
    expected = zip(COMPONENT_SCORES, m, u, [match_prior] * 8, *weights)
    assert_same_rows(
        to_sorted_tuples(QUERIES["agreement_weights"](spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "learned_match_model",
        "learned_score_calibration",
        "agreement_weights",
        "suspect_verdicts",
        "mismatch_root_causes",
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()


def test_flipped_labels_are_ranked_first():
    rng, rows = Random(6), []
    for i in range(600):
        is_match, is_flipped = i % 2 == 0, i < 12
        score = rng.uniform(0.75, 1) if is_match else rng.uniform(0.1, 0.5)
        label = "match" if is_match != is_flipped else "no match"
        rows.append(make_pair(f"s{i}", "t", er_score=score, human_review=label))
    unusable_rows = [
        make_pair("unsure", "t", human_review="unsure"),
        make_pair(None, "t", human_review="match"),
    ]

    key_by_rank = index_by_key(
        rank_suspect_labels(truth_table(*rows, *unusable_rows)),
        "suspect_rank",
        SOURCE_KEY,
    )

    assert sorted(key_by_rank) == list(range(1, 601))
    assert {key_by_rank[rank] for rank in range(1, 13)} == {f"s{i}" for i in range(12)}
