"""Dense feature extraction and lexicon training for the toxicity model.

The lexicon is learned from labelled texts, so it covers the languages in the training data. Its
terms are words and stems, weighted by how confidently the toxic rate of texts containing them
exceeds the base rate. To prevent target leakage, the labelled texts are split into folds and each
text's features are computed with out-of-fold weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairgauge.llm.texts import compute_partial_counts, with_text_metrics

FOLDS = 5

FEATURES = (
    "log_words",
    "word_weight",
    "word_density",
    "strongest_word",
    "stem_weight",
    "stem_density",
    "strongest_stem",
    "second_person_rate",
    "weight_near_second_person",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_WORDS = """
    you your yours yourself you're u ur
    du dich dir dein deine ihr euch
    tu toi ton vous votre
    tú usted ustedes vosotros
""".split()
_PROXIMITY_WINDOW = 4

# Maps leetspeak digits and symbols to the letters they represent.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "*._")
_OBFUSCATED_PATTERN = r"\p{L}[013457@$!*._]+\p{L}"
_ELONGATED_PATTERN = "|".join(letter * 4 for letter in ascii_lowercase)
_PUNCTUATION = punctuation + "¡¿«»‘’“”„…"

_STEM_SIZES = (4, 6)
_MAX_TERM_LENGTH = 40
# The z-score for the confidence bound on a term's toxic rate, and the minimum weight to keep.
_CONFIDENCE_Z = 2.0
_MIN_WEIGHT = 0.35


@dataclass(frozen=True)
class Lexicon:
    """``weights[f, t]`` is the weight of ``terms[t]`` for fold ``f``; the last row is for inference."""

    terms: pa.Array
    weights: np.ndarray


@dataclass(frozen=True)
class _Tokens:
    """Dictionary-encoded tokens. Per token, ``row`` indexes the texts and ``entry`` the other arrays."""

    row: np.ndarray
    entry: np.ndarray
    written: pa.Array
    words: pa.Array
    stems: list[pa.Array]
    obfuscated: pa.Array


def train_lexicon(
    examples: DataFrame, max_terms: int, known_words: Sequence[str] = ()
) -> Lexicon:
    """Learn the top ``max_terms`` terms by weight from texts with ``toxic`` (0 or 1) and ``fold``.

    ``known_words`` are added with the maximum weight.
    """

    def out_of_fold_sums(texts: Column) -> list[Column]:
        return [
            F.sum(F.when(F.col("fold") != fold, value).otherwise(0)).alias(
                f"{name}_{fold}"
            )
            for fold in range(FOLDS)
            for name, value in (("toxic", F.col("toxic")), ("texts", texts))
        ]

    totals = examples.agg(*out_of_fold_sums(F.lit(1))).fillna(0).first()
    weights = [
        _term_weight(
            f"toxic_{f}",
            f"texts_{f}",
            totals[f"toxic_{f}"] / (totals[f"texts_{f}"] + 1),
        )
        for f in range(FOLDS)
    ]
    input_cols = F.col("fold"), F.col("toxic")
    counts = compute_partial_counts(
        examples, _count_terms, "term string, fold int", ["toxic", "texts"], *input_cols
    )
    top_terms = (
        counts.groupBy("term")
        .agg(*out_of_fold_sums(F.col("texts")))
        .select(
            "term",
            F.array(*weights).alias("weights"),
            (sum(weights) / FOLDS).alias("mean"),
        )
        .where(F.col("mean") > 0)
        .orderBy(F.desc("mean"), "term")
        .take(max_terms)
    )
    weights_by_term = {term: [*weights, mean] for term, weights, mean in top_terms}
    weights_by_term |= {word.lower(): [1.0] * (FOLDS + 1) for word in known_words}
    weight_matrix = np.array(list(weights_by_term.values())).reshape(-1, FOLDS + 1)
    return Lexicon(pa.array(list(weights_by_term), pa.string()), weight_matrix.T)


def with_features(
    docs: DataFrame, lexicon: Lexicon, name: str, fold: Column | None = None
) -> DataFrame:
    """Add an array column ``name`` with each text's ``FEATURES``. Pass ``fold`` for training data."""
    fold = F.lit(FOLDS) if fold is None else fold
    return with_text_metrics(
        docs, partial(_extract_features, lexicon, name), f"{name} array<double>", fold
    )


def _term_weight(toxic: str, texts: str, base_rate: float) -> Column:
    """Return the Wilson lower bound of a term's toxic rate, rescaled from [base_rate, 1] to [0, 1]."""
    positives = F.col(toxic)
    trials = F.col(texts)
    z_squared = _CONFIDENCE_Z**2
    spread = F.sqrt(
        positives * (trials - positives) / F.greatest(trials, F.lit(1)) + z_squared / 4
    )
    lower_bound = (positives + z_squared / 2 - _CONFIDENCE_Z * spread) / (
        trials + z_squared
    )
    weight = (lower_bound - base_rate) / (1 - base_rate)
    return F.when(weight >= _MIN_WEIGHT, weight).otherwise(0.0)


def _tokenize(texts: pa.Array) -> _Tokens:
    token_lists = pc.utf8_split_whitespace(texts)
    is_non_empty = pc.not_equal(token_lists.flatten(), "")
    encoded = token_lists.flatten().filter(is_non_empty).dictionary_encode()
    words = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _PUNCTUATION))
    is_obfuscated = pc.match_substring_regex(words, _OBFUSCATED_PATTERN)
    deobfuscated = [
        word.translate(_DEOBFUSCATION_TABLE)
        for word in words.filter(is_obfuscated).tolist()
    ]
    words = pc.replace_with_mask(
        words, is_obfuscated, pa.array(deobfuscated, words.type)
    )
    return _Tokens(
        row=token_lists.value_parent_indices().filter(is_non_empty).to_numpy(),
        entry=encoded.indices.to_numpy(),
        written=encoded.dictionary,
        words=words,
        # No word ends in a hyphen, so stems cannot collide with words.
        stems=[
            pc.utf8_rpad(pc.utf8_slice_codeunits(words, 0, n), n + 1, "-")
            for n in _STEM_SIZES
        ],
        obfuscated=pc.or_(
            is_obfuscated, pc.match_substring_regex(words, _ELONGATED_PATTERN)
        ),
    )


def _count_terms(texts: pa.Array, folds: pa.Array, toxic: pa.Array) -> dict:
    tokens = _tokenize(texts)
    forms = [tokens.words, *tokens.stems]
    terms = pa.concat_arrays(forms).dictionary_encode()
    token_term_ids = (
        terms.indices.to_numpy()
        .astype(np.int64)
        .reshape(len(forms), -1)[:, tokens.entry]
    )
    term_ids, row_ids = np.divmod(
        np.unique_counts(token_term_ids * len(texts) + tokens.row).values, len(texts)
    )
    is_valid_length = (
        pc.utf8_length(terms.dictionary).to_numpy()[term_ids] <= _MAX_TERM_LENGTH
    )
    return {
        "term": terms.dictionary.take(term_ids[is_valid_length]),
        "fold": folds.take(row_ids[is_valid_length]),
        "toxic": toxic.take(row_ids[is_valid_length]),
        "texts": np.ones(is_valid_length.sum(), np.int64),
    }


def _extract_features(
    lexicon: Lexicon, name: str, texts: pa.Array, folds: pa.Array
) -> dict:
    tokens = _tokenize(texts)
    token_folds = folds.to_numpy()[tokens.row]
    n_words = np.maximum(np.bincount(tokens.row, minlength=len(texts)), 1)

    def expand_to_tokens(entry_values: pa.Array) -> np.ndarray:
        return entry_values.to_numpy(zero_copy_only=False)[tokens.entry]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.row, values, len(texts))

    # Pad token positions between texts so that proximity windows never reach into another text.
    positions = np.arange(len(tokens.row)) + (tokens.row + 1) * _PROXIMITY_WINDOW
    is_second_person = expand_to_tokens(
        pc.is_in(tokens.words, pa.array(_SECOND_PERSON_WORDS))
    )
    proximity_mask = np.zeros(
        len(positions) + (len(texts) + 1) * _PROXIMITY_WINDOW, bool
    )
    proximity_mask[
        positions[is_second_person, None]
        + np.arange(-_PROXIMITY_WINDOW, _PROXIMITY_WINDOW + 1)
    ] = True
    is_all_caps = pc.and_(
        pc.utf8_is_upper(tokens.written), pc.greater(pc.utf8_length(tokens.words), 1)
    )
    punctuation_counts = pc.add(
        *(pc.count_substring(tokens.written, mark) for mark in "!?")
    )
    features = {
        "log_words": np.log(n_words),
        "second_person_rate": sum_per_text(is_second_person) / n_words,
        "weight_near_second_person": 0,
        "capitals_rate": sum_per_text(expand_to_tokens(is_all_caps)) / n_words,
        "punctuation_rate": sum_per_text(expand_to_tokens(punctuation_counts))
        / n_words,
        "obfuscation_rate": sum_per_text(expand_to_tokens(tokens.obfuscated)) / n_words,
    }

    weight_matrix = np.pad(lexicon.weights, ((0, 0), (0, 1)))
    for kind, forms in (("word", [tokens.words]), ("stem", tokens.stems)):
        term_ids = [
            expand_to_tokens(pc.index_in(form, lexicon.terms).fill_null(-1))
            for form in forms
        ]
        weights = weight_matrix[token_folds, term_ids].max(axis=0)
        features[f"{kind}_weight"] = sum_per_text(weights)
        features[f"{kind}_density"] = features[f"{kind}_weight"] / n_words
        features[f"strongest_{kind}"] = np.zeros(len(texts))
        np.maximum.at(features[f"strongest_{kind}"], tokens.row, weights)
        features["weight_near_second_person"] += sum_per_text(
            weights * proximity_mask[positions]
        )
    return {name: list(np.column_stack([features[feature] for feature in FEATURES]))}
