import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pairgauge.llm.language import (
    _count_ngrams,
    _predict_languages,
    identify_language,
    train_language_profiles,
)
from pairgauge.llm.queries import document_languages
from pairgauge.sources.tables import read_table
from tests.llm.corpus import make_documents, collect_ordered
from tests.support.rows import make_dataframe

# Synthetic training sentences.
TRAINING_TEXTS = {
    "de": "Der schnelle Fuchs springt über den Zaun, und die Katze schläft in der Küche.",
    "en": "The quick fox jumps over the fence, and the cat is sleeping in the kitchen.",
    "ru": "Быстрая лиса прыгает через забор, а кошка спит на кухне.",
}


def make_training_df(rows):
    return make_dataframe(list(rows), lang="string", text="string")


def reference_ngram_profile(text, size):
    encoded = (" " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " ").encode()
    counts = Counter(
        encoded[i : i + n] for n in range(1, 5) for i in range(len(encoded) - n + 1)
    )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_similarity(doc_profile, lang_profile, size):
    distances = [
        abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
        for rank, ngram in enumerate(doc_profile)
    ]
    return 1 - sum(distances) / (len(doc_profile) * size)


def test_scores_match_out_of_place_distance_reference():
    texts = {
        "en": "THE fence -- 42 in the  kitchen!",
        "de": "die Küche",
        "ru": "кошка и лиса",
    }
    profiles = train_language_profiles(
        make_training_df(TRAINING_TEXTS.items()), size=120
    )
    actual = collect_ordered(
        identify_language(make_documents(texts.values()), profiles),
        "lang_pred",
        "score",
    )
    assert actual == [
        (
            lang,
            pytest.approx(
                reference_similarity(
                    reference_ngram_profile(text, 120),
                    reference_ngram_profile(TRAINING_TEXTS[lang], 120),
                    120,
                )
            ),
        )
        for lang, text in texts.items()
    ]


def test_edge_case_predictions_are_independent_of_batch_position():
    # Synthetic edge cases: control characters, multibyte separators, single letters and no letters.
    edge_cases = [
        None,
        "a",
        "a",
        "",
        "the\0\0\0cat\x7f",
        "42",
        "«Küche»\u00a0—\u2003😀 и",
        "z z",
        " ",
        "字",
    ]
    texts = [
        *edge_cases,
        TRAINING_TEXTS["de"] * 500,
        *edge_cases,
        *TRAINING_TEXTS.values(),
    ] * 2
    reference_profiles = {
        lang: reference_ngram_profile(text, 120)
        for lang, text in TRAINING_TEXTS.items()
    }

    def reference_prediction(text):
        if not any(map(str.isalpha, text or "")):
            return "und", 0.0, 0.0
        scores = {
            lang: reference_similarity(reference_ngram_profile(text, 120), profile, 120)
            for lang, profile in reference_profiles.items()
        }
        second_best, best = sorted(scores.values())[-2:]
        return max(scores, key=scores.get), best, best - second_best

    profiles = train_language_profiles(
        make_training_df(TRAINING_TEXTS.items()), size=120
    )
    result_df = identify_language(make_documents(texts).coalesce(1), profiles)
    assert collect_ordered(result_df, "lang_pred", "score", "margin") == list(
        map(reference_prediction, texts)
    )


def test_ngram_counts_include_duplicate_rows_and_respect_row_boundaries():
    rows = [("x", "ab"), ("y", "b"), ("z", "12"), ("x", "ab"), ("x", ""), ("y", "é")]
    expected = Counter()
    for lang, text in rows:
        encoded = f" {text} ".encode() if text.isalpha() else b""
        ngrams = (
            encoded[i : i + n] for n in range(1, 5) for i in range(len(encoded) - n + 1)
        )
        expected.update((lang, int.from_bytes(ngram, "big")) for ngram in ngrams)

    languages, texts = map(pa.array, zip(*rows))
    counts = pa.table(_count_ngrams(texts, languages)).to_pylist()
    assert {(row["lang"], row["gram"]): row["uses"] for row in counts} == expected


def test_peak_memory_stays_below_materializing_all_ngram_lengths():
    profiles = train_language_profiles(make_training_df(TRAINING_TEXTS.items()))
    texts = pa.array([TRAINING_TEXTS["en"] * 10_000])
    languages = pa.array(["en"])
    tracemalloc.start()
    try:
        _count_ngrams(texts, languages)
        _predict_languages(profiles, texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 25 * texts.nbytes


def test_texts_without_letters_are_undetermined_and_excluded_from_training():
    profiles = train_language_profiles(
        make_training_df(
            [*TRAINING_TEXTS.items(), (None, "abc"), ("x", None), ("y", "12")]
        )
    )
    assert profiles.languages == ("de", "en", "ru")
    result_df = identify_language(
        make_documents([None, "", "12 + 3 😀", "́", "字"]), profiles
    )
    assert collect_ordered(result_df, "lang_pred")[:4] == ["und"] * 4
    assert collect_ordered(result_df, "score")[:4] == [0.0] * 4
    assert collect_ordered(result_df, "lang_pred")[4] in TRAINING_TEXTS


def test_language_ties_are_broken_alphabetically():
    profiles = train_language_profiles(
        make_training_df([("b", "same words"), ("a", "same words")])
    )
    result_df = identify_language(make_documents(["same words"]), profiles)
    assert collect_ordered(result_df, "lang_pred", "score", "margin") == [
        ("a", 1.0, 0.0)
    ]


def test_language_is_undetermined_without_training_data():
    result_df = identify_language(
        make_documents(["words"]), train_language_profiles(make_training_df([]))
    )
    assert collect_ordered(result_df, "lang_pred") == ["und"]


def test_very_long_text_is_classified_without_truncation():
    text = TRAINING_TEXTS["en"] * 3000 + TRAINING_TEXTS["ru"] * 12_000
    result_df = identify_language(
        make_documents([text]),
        train_language_profiles(make_training_df(TRAINING_TEXTS.items())),
    )
    assert collect_ordered(result_df, "lang_pred") == ["ru"]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).where("held_out")
    labeled_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert labeled_df.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.98
