"""Toxicity scoring using gradient-boosted trees on dense features, with isotonic calibration."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairgauge.llm.texts import filter_documents, unique_column_name, valid_utf8_text
from pairgauge.llm.toxicity_features import FOLDS, Lexicon, train_lexicon, with_features
from pairgauge.operators.ranking import top_n_per_group
from pairgauge.sources.storage import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

_CALIBRATION_FOLD = 0
_EXAMPLES_PER_TASK = 50_000
# Number of low-weight prior points on the identity line added to the calibration data. They
# preserve the uncalibrated probability in ranges with no calibration examples.
_PRIOR_POINTS = 21
_PRIOR_WEIGHT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. If either class had no examples, it has no trees and predicts ``base_rate``."""

    lexicon: Lexicon
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
    known_words: Sequence[str] = (),
    n_trees: int = 12,
) -> ToxicityModel:
    """Train a model on the documents labelled in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` labels are sampled by id hash, which also bounds the broadcast size.
    The lexicon has at most ``max_terms`` terms in addition to ``known_words``. The trees are
    fitted on four fifths of the examples and calibrated on the rest.

    Label rows containing a null are ignored. Identical texts are deduplicated into one example,
    which is toxic if any of its labels is. If either class has no examples, the model scores every
    text with the toxic base rate, or 0 if there are no examples at all.
    """
    sampled_labels = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    keyed_docs = labelled_docs.select(
        F.xxhash64(valid_utf8_text()).alias("key"), "text", "toxic"
    )
    deduplicated = top_n_per_group(
        keyed_docs, ["key"], [F.desc("toxic")], 1, "copy"
    ).drop("copy")
    is_train = F.col("fold") != _CALIBRATION_FOLD

    with scratch_scope(docs.sparkSession):
        examples, metrics = materialize_with_metrics(
            deduplicated.withColumn("fold", F.pmod("key", F.lit(FOLDS)).cast("int")),
            "examples",
            base_rate=F.avg("toxic"),
            fitted_rate=F.avg(F.when(is_train, F.col("toxic"))),
        )
        lexicon = train_lexicon(examples, max_terms, known_words)
        if metrics["fitted_rate"] in (None, 0, 1):
            return ToxicityModel(lexicon, metrics["base_rate"] or 0.0)

        features_df = with_features(examples, lexicon, "features", F.col("fold")).drop(
            "text"
        )
        # Boosting runs many jobs; a fixed order and few partitions keep them reproducible and fast.
        sorted_df = materialize(features_df, "features").orderBy("key")
        dataset = sorted_df.coalesce(ceil(max_examples / _EXAMPLES_PER_TASK))
        dataset = dataset.withColumn("features", array_to_vector("features"))
        classifier = GBTClassifier(
            labelCol="toxic",
            maxIter=n_trees,
            maxDepth=3,
            maxBins=256,
            minInstancesPerNode=2,
            stepSize=0.3,
            checkpointInterval=-1,
            seed=0,
        )
        trees = classifier.fit(dataset.where(is_train))
        holdout_df = _with_probability(dataset.where(~is_train), trees, "features")
        return ToxicityModel(
            lexicon, metrics["base_rate"], trees, _fit_calibrator(holdout_df)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic) and ``predicted``, without a shuffle.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. Only the text is used,
    and it is not truncated. Null text is scored as an empty string, and duplicate rows get the
    same score. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    if model.trees is None:
        scored_df = docs.withColumn("score", F.lit(model.base_rate))
    else:
        features_col = unique_column_name(docs, "evidence")
        features_df = with_features(docs.drop("score"), model.lexicon, features_col)
        features_df = features_df.withColumn(
            features_col, array_to_vector(features_col)
        )
        calibration = model.calibration
        scored_df = calibration.transform(
            _with_probability(features_df, model.trees, features_col),
            {calibration.featuresCol: features_col, calibration.predictionCol: "score"},
        ).drop(features_col)
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents that ``score_toxicity`` scores below the threshold, unmodified."""
    is_non_toxic = F.col("score") < threshold
    return filter_documents(
        docs, lambda df: score_toxicity(df, model).where(is_non_toxic)
    )


def _with_probability(
    df: DataFrame, trees: GBTClassificationModel, features_col: str
) -> DataFrame:
    """Replace the feature vector in ``features_col`` with the predicted probability of class 1."""
    probability_col = unique_column_name(df, "classes")
    params = {
        trees.featuresCol: features_col,
        trees.probabilityCol: probability_col,
        trees.rawPredictionCol: "",
        trees.predictionCol: "",
    }
    predictions = trees.transform(df, params)
    return predictions.withColumn(
        features_col, vector_to_array(probability_col)[1]
    ).drop(probability_col)


def _fit_calibrator(holdout_df: DataFrame) -> IsotonicRegressionModel:
    probability = F.col("id") / (_PRIOR_POINTS - 1)
    prior = holdout_df.sparkSession.range(_PRIOR_POINTS, numPartitions=1)
    points = holdout_df.select("features", "toxic", F.lit(1.0).alias("weight")).union(
        prior.select(probability, probability, F.lit(_PRIOR_WEIGHT))
    )
    return IsotonicRegression(labelCol="toxic", weightCol="weight").fit(points)
