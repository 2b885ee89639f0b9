"""A logistic regression challenger to the threshold rule, also used to detect label errors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.config import ConfigError
from pairgauge.functions.values import (
    VERDICT_MATCH,
    any_of,
    is_confirmed_match,
    has_pair_keys,
    review_verdict,
)
from pairgauge.operators.ordered import with_running_totals, sort_into_slices
from pairgauge.operators.reshape import union_all
from pairgauge.operators.sides import ER
from pairgauge.plans.learning.folds import NUM_FOLDS, fold, is_held_out
from pairgauge.plans.pairs import get_latest_pair_rows, pair_up, read_er_and_truth
from pairgauge.schema import COMPONENT_SCORES, KEYS, ROW_ID, SCORES, TRUTH_TABLE
from pairgauge.sources.batches import BatchLog
from pairgauge.sources.storage import materialize, new_scratch_path
from pairgauge.sources.tables import create_literal_table, read_table

INPUT_COLUMNS = (*SCORES, "er_rank")

# Prior probability that a review verdict is wrong.
LABEL_ERROR_RATE = 0.02

_INTERCEPT = "intercept"
_WEIGHT_TYPES = {"feature": "string", "weight": "double"}


@dataclass(frozen=True)
class MatchModel:
    """A logistic regression that predicts match probability from a pair's nine scores and rank."""

    weights: Mapping[str, float]

    @classmethod
    def fit(cls, pairs: DataFrame, label: Column) -> MatchModel:
        """Fit the model on all pairs with a non-null ``label``."""
        examples = pairs.where(label.isNotNull()).withColumn(
            "label", label.cast("long")
        )
        # One example with null scores per class acts as a prior, and keeps the fit well defined
        # when a class has no labeled pairs yet.
        prior = pairs.sparkSession.range(2, numPartitions=1).toDF("label")
        features = _build_features()
        vector = array_to_vector(F.array(*features.values()))
        training = union_all([examples, prior]).select(
            vector.alias("features"), "label"
        )
        # With so few features, Newton's method needs a tenth as many passes as gradient descent.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, maxIter=15, tol=1e-2
        )
        model = estimator.fit(training)
        weights = zip(features, model.coefficients.toArray().tolist())
        return cls({_INTERCEPT: model.intercept, **dict(weights)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MatchModel:
        """Load the latest model version from ``path``."""
        versions = BatchLog(spark, path, _WEIGHT_TYPES)
        if not (latest := versions.batches()[-1:]):
            raise ConfigError(f"no match model has been saved at {path}")
        return cls({row.feature: row.weight for row in versions.read(latest).collect()})

    def save(self, spark: SparkSession, path: str) -> None:
        """Append the weights to the table at ``path`` as a new version."""
        rows = [dict(zip(_WEIGHT_TYPES, item)) for item in self.weights.items()]
        versions = BatchLog(spark, path, _WEIGHT_TYPES)
        versions.write(
            create_literal_table(spark, rows, _WEIGHT_TYPES), versions.next_batch()
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a match ``probability`` column, computed from the nine scores and the rank."""
        terms = (
            self.weights[name] * feature for name, feature in _build_features().items()
        )
        log_odds = sum(terms, F.lit(self.weights[_INTERCEPT]))
        return pairs.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


def _build_features() -> dict[str, Column]:
    """Build the feature columns, rescaling percentages and flagging null or out-of-range scores."""

    def normalize_score(name: str) -> Column:
        score = F.col(name)
        return F.when(score.between(0, 1), score).when(
            score.between(1, 100), score / 100
        )

    scores = {name: normalize_score(name) for name in SCORES}
    rank = F.when(F.col("er_rank") >= 1, F.col("er_rank"))
    features = {
        **scores,
        "inverse_rank": 1 / rank,
        "is_first": rank == 1,
        "no_rank": rank.isNull(),
        "no_score": scores["er_score"].isNull(),
        "no_component": any_of(scores[name].isNull() for name in COMPONENT_SCORES),
    }
    return {
        name: F.zeroifnull(value.cast("double")) for name, value in features.items()
    }


def train_and_score_pairs(paired: DataFrame, model_path: str) -> DataFrame:
    """Fit a model on the training split, save it, and score every matcher pair."""
    pairs = materialize(
        paired.where(ER(ROW_ID).isNotNull()).select(
            *KEYS,
            is_held_out().alias("held_out"),
            review_verdict().alias("verdict"),
            *ER.plain(*INPUT_COLUMNS),
        ),
        "examples",
    )
    model = MatchModel.fit(
        pairs.where(~F.col("held_out")), F.col("verdict") == VERDICT_MATCH
    )
    model.save(paired.sparkSession, model_path)
    return model.score(pairs).drop(*INPUT_COLUMNS)


def rank_suspect_labels(
    truth: DataFrame, error_rate: float = LABEL_ERROR_RATE
) -> DataFrame:
    """Rank pairs by the probability that their latest verdict is wrong, highest first.

    Uses two-fold cross-fitting by source record, so no pair is scored by a model trained on its
    own label. The model's prediction is the prior. Each verdict on the pair, including the
    latest, then updates the odds as an independent observation that is wrong with probability
    ``error_rate``.
    """
    is_confirmed = F.col("verdict") == VERDICT_MATCH
    reviews = (
        truth.where(has_pair_keys())
        .select(*KEYS, ROW_ID, is_confirmed_match().alias("yes"))
        .distinct()
    )
    votes = reviews.groupBy(*KEYS).agg(
        F.count_if("yes").alias("match_votes"),
        F.count_if(~F.col("yes")).alias("no_match_votes"),
    )
    pairs = materialize(
        get_latest_pair_rows(truth)
        .select(
            *KEYS,
            *INPUT_COLUMNS,
            review_verdict().alias("verdict"),
            (fold() < NUM_FOLDS / 2).alias("half"),
        )
        .where(F.col("verdict").isNotNull())
        .join(votes, list(KEYS)),
        "verdicts",
    )
    scored_pairs = union_all(
        MatchModel.fit(pairs.where(~in_fold), is_confirmed).score(pairs.where(in_fold))
        for in_fold in (F.col("half"), ~F.col("half"))
    )

    probability = F.greatest(F.least("probability", F.lit(1 - 1e-9)), F.lit(1e-9))
    vote_margin = F.col("match_votes") - F.col("no_match_votes")
    match_log_odds = F.log(probability / (1 - probability)) + vote_margin * F.log(
        F.lit(1 / error_rate - 1)
    )
    label_log_odds = F.when(is_confirmed, match_log_odds).otherwise(-match_log_odds)
    sort_keys = ["trust", *KEYS]
    sorted_pairs = sort_into_slices(
        scored_pairs.drop(*COMPONENT_SCORES).withColumns(
            {"trust": label_log_odds, "pairs": F.lit(1)}
        ),
        sort_keys,
    )
    return with_running_totals(sorted_pairs, [], sort_keys, ["pairs"]).select(
        (F.col("pairs_before") + 1).alias("suspect_rank"),
        *KEYS,
        "verdict",
        "er_score",
        "er_rank",
        F.col("probability").alias("match_probability"),
        "match_votes",
        "no_match_votes",
        (1 / (1 + F.exp("trust"))).alias("suspicion"),
    )


def learned_match_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a match model on the review verdicts, save it, and score every matcher pair."""
    paired = pair_up(*read_er_and_truth(spark, data_dir), how="left")
    return train_and_score_pairs(
        paired, output_dir or new_scratch_path(spark, "match-model")
    )


def suspect_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ground truth pairs by label error probability to prioritize them for re-review."""
    return rank_suspect_labels(read_table(spark, data_dir, TRUTH_TABLE))
