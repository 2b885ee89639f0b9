from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pairgauge.llm.queries import toxicity_scores
from pairgauge.llm.toxicity import score_toxicity, train_toxicity
from pairgauge.llm.toxicity_features import (
    FEATURES,
    FOLDS,
    Lexicon,
    train_lexicon,
    with_features,
)
from pairgauge.sources.tables import read_table
from tests.llm.corpus import (
    TOXIC_WORDS,
    make_documents,
    collect_ordered,
    make_labels,
    generate_text,
    generate_toxic_text,
)
from tests.support.rows import make_dataframe


def test_extracts_lexicon_second_person_capitalization_and_obfuscation_features():
    lexicon = Lexicon(
        pa.array(["snorkit", "snor-"]), np.tile([1.0, 0.5], (FOLDS + 1, 1))
    )
    # These insults are made up for the test.
    texts = ["YOU sn0rk!t!! a b c d e f g snorbag?", "snorkit", None]
    feature_vectors = collect_ordered(
        with_features(make_documents(texts).coalesce(1), lexicon, "x"), "x"
    )
    assert dict(zip(FEATURES, feature_vectors[0])) == {
        "log_words": pytest.approx(np.log(10)),
        "word_weight": 1,
        "word_density": 0.1,
        "strongest_word": 1,
        "stem_weight": 1,
        "stem_density": 0.1,
        "strongest_stem": 0.5,
        "second_person_rate": 0.1,
        "weight_near_second_person": 1.5,
        "capitals_rate": 0.1,
        "punctuation_rate": 0.4,
        "obfuscation_rate": 0.1,
    }
    assert feature_vectors[1][FEATURES.index("weight_near_second_person")] == 0
    assert feature_vectors[2] == [0] * len(FEATURES)


def test_term_weights_are_computed_out_of_fold():
    rows = [("lonely common", 1, 2)] * 9 + [("common", 0, i % FOLDS) for i in range(90)]
    lexicon = train_lexicon(
        make_dataframe(rows, text="string", toxic="int", fold="int"), 100, ["Given"]
    )
    weights = dict(zip(lexicon.terms.tolist(), lexicon.weights.T))
    assert set(weights) == {"lonely", "lone-", "lonely-", "given"}
    assert (weights["lonely"] > 0).tolist() == [True, True, False, True, True, True]


def test_classifies_unseen_texts_including_long_and_obfuscated(rudeness_model):
    clean = [
        None,
        "",
        *(generate_text(f"new{seed}", 60) for seed in range(50)),
        generate_text(1, 100_000),
    ]
    toxic = [generate_toxic_text(f"new{seed}") for seed in range(50)]
    toxic += [
        f"{generate_text(2, 40)} {' '.join(TOXIC_WORDS).replace('i', '1')}",
        f"{clean[-1]} {generate_toxic_text(3)}",
    ]
    scored_df = score_toxicity(make_documents(clean + toxic), rudeness_model)
    assert collect_ordered(scored_df, "predicted") == [0] * len(clean) + [1] * len(
        toxic
    )


def test_scores_are_calibrated_on_noisy_labels():
    rng = Random(4)
    texts = [
        generate_toxic_text(seed) if seed % 4 == 0 else generate_text(seed, 43)
        for seed in range(4000)
    ]
    labels = [
        int(rng.random() < (0.8 if seed % 4 == 0 else 0.1)) for seed in range(4000)
    ]
    model = train_toxicity(
        make_documents(texts), make_labels(labels), max_examples=3000
    )
    scores = np.array(
        collect_ordered(score_toxicity(make_documents(texts), model), "score")
    )
    assert scores[::4].mean() == pytest.approx(0.8, abs=0.07)
    assert scores[1::4].mean() == pytest.approx(0.1, abs=0.04)


@pytest.mark.parametrize(("marks", "score"), [([], 0), ([0, None], 0), ([1, 1], 1)])
def test_single_class_training_data_gives_constant_score(marks, score):
    docs = make_documents(["one", None])
    model = train_toxicity(docs, make_labels(marks))
    assert collect_ordered(score_toxicity(docs, model), "score") == [score] * 2


def test_predicts_held_out_sample_labels(spark, sample_dir):
    scored_df = toxicity_scores(spark, sample_dir).where("held_out")
    labeled_df = scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.7
    assert positive_rate_by_label[0] < 0.02
