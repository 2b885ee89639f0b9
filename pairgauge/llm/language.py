"""Language identification using rank-order n-gram profiles.

A profile lists the most frequent n-grams of a text or language in descending frequency. A document
is assigned the language with the smallest out-of-place distance to its own profile (Cavnar and
Trenkle, "N-gram-based text categorization"). N-grams are sequences of one to four UTF-8 bytes from
the lowercased words and the single spaces around them, so each fits one 32-bit integer in any
script.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairgauge.llm.texts import compute_partial_counts, with_text_metrics
from pairgauge.operators.ranking import top_n_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Rank each language's n-grams within this many buckets first, so no task processes all of them.
_TOP_K_BUCKETS = 64
_MAX_NGRAM_LENGTH = 4
_NGRAM_BITS = 8 * _MAX_NGRAM_LENGTH
# Word separators. Regex replacement is slow per match, so ASCII uses a translation table.
_NON_ASCII_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\x00-\x7f]+"
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalpha())
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
# Appended to each normalized text so that no n-gram spans two texts.
_END_PADDING = bytes(_MAX_NGRAM_LENGTH - 1)
# Approximate batch size for prediction, chosen to keep NumPy calls few and arrays small.
_BATCH_BYTES = 1 << 15


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ranks for each language.

    ``grams`` is sorted. ``ranks[g, l]`` is the rank of ``grams[g]`` in ``languages[l]``, or -1 if
    it is not in that profile.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def train_language_profiles(labeled_df: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams across all texts of each ``lang``.

    Rows with a null language or no letters are ignored, duplicate rows are counted each time, and
    frequency ties are broken by the n-gram's integer value.
    """
    training_df = labeled_df.where(F.col("lang").isNotNull())
    counts_df = (
        compute_partial_counts(
            training_df,
            _count_ngrams,
            "lang string, gram long",
            ["uses"],
            F.col("lang"),
        )
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    order_by = [F.desc("uses"), "gram"]
    bucketed_df = counts_df.withColumn(
        "heat", F.pmod(F.xxhash64("gram"), F.lit(_TOP_K_BUCKETS))
    )
    candidates_df = top_n_per_group(
        bucketed_df, ["lang", "heat"], order_by, size, "place"
    )
    top_ngrams_df = top_n_per_group(candidates_df, ["lang"], order_by, size, "place")
    entries = top_ngrams_df.limit(MAX_LANGUAGES * size + 1).toArrow()
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    ngrams, ngram_indices = np.unique(entries["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[ngram_indices, language_indices] = entries["place"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``margin`` to each document, without a shuffle.

    ``score`` is 1 minus the out-of-place distance normalized by its maximum, and ``margin`` is the
    difference from the second-best score. Ties go to the language whose name sorts first.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the
    profiles are empty. Texts are never truncated, and each row is classified independently,
    including duplicates. Existing columns with the output names are overwritten.
    """
    output_schema = "lang_pred string, score double, margin double"
    return with_text_metrics(docs, partial(_predict_languages, profiles), output_schema)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as lowercase words surrounded by spaces, or empty if it has no letters."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    words = pc.replace_substring_regex(padded, _NON_ASCII_SEPARATOR_PATTERN, " ")
    encoded = pc.if_else(pc.match_substring_regex(texts, r"\p{L}"), words, "").cast(
        "binary"
    )
    return [text.as_py().translate(_SEPARATORS_TO_SPACES) for text in encoded]


def _extract_ngrams(normalized_texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest n-gram starting at each byte, and the bounds of each text.

    N-grams are zero-padded past the end of a text. Consecutive spaces are collapsed into one.
    """
    codes = np.frombuffer(_END_PADDING.join([*normalized_texts, b""]), np.uint8)
    is_space = codes == ord(" ")
    codes = np.delete(codes, np.flatnonzero(is_space[:-1] & is_space[1:]))
    ngrams = codes.astype(np.uint32)
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams <<= 8
        ngrams[:-offset] |= codes[offset:]
    ends = np.flatnonzero(codes == 0)[:: len(_END_PADDING)]
    return ngrams[codes != 0], np.append(
        0, ends - len(_END_PADDING) * np.arange(len(ends))
    )


def _iter_ngram_counts(
    ngrams: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of all lengths and their counts for each range from ``_extract_ngrams``.

    Only the longest n-grams are sorted, in place. Shorter ones are their prefixes, so they are
    already in order.
    """
    for range_ngrams in _iter_slices(ngrams, bounds):
        range_ngrams.sort()
    positions = np.arange(len(ngrams))
    is_range_start = np.zeros(len(ngrams), bool)
    is_range_start[bounds[bounds < len(ngrams)]] = True

    ngrams_by_length, counts_by_length = [], []
    for _ in range(_MAX_NGRAM_LENGTH):
        run_starts = np.flatnonzero(
            is_range_start | np.append(True, ngrams[1:] != ngrams[:-1])
        )
        ngrams = ngrams[run_starts]
        positions = positions[run_starts]
        is_range_start = is_range_start[run_starts]
        in_text = (ngrams & 0xFF) != 0
        distinct_bounds = np.searchsorted(positions[in_text], bounds)
        ngrams_by_length.append(_iter_slices(ngrams[in_text], distinct_bounds))
        counts_by_length.append(
            _iter_slices(
                np.diff(positions, append=bounds[-1:])[in_text], distinct_bounds
            )
        )
        ngrams = ngrams >> 8
    for range_ngrams, counts in zip(zip(*ngrams_by_length), zip(*counts_by_length)):
        yield np.concatenate(range_ngrams), np.concatenate(counts)


def _iter_slices(values: Sequence, bounds: np.ndarray) -> Iterator:
    return (values[start:end] for start, end in pairwise(bounds.tolist()))


def _count_ngrams(texts: pa.Array, languages: pa.Array) -> dict:
    encoded_languages = languages.dictionary_encode()
    normalized_texts = _normalize_texts(texts)
    longest_ngrams, bounds = _extract_ngrams(
        normalized_texts[row] for row in np.argsort(encoded_languages.indices)
    )
    language_offsets = np.append(0, np.cumsum(np.bincount(encoded_languages.indices)))
    ngrams, counts = zip(*_iter_ngram_counts(longest_ngrams, bounds[language_offsets]))
    language_indices = np.repeat(np.arange(len(ngrams)), list(map(len, ngrams)))
    return {
        "lang": encoded_languages.dictionary.take(language_indices),
        "gram": np.concatenate(ngrams),
        "uses": np.concatenate(counts),
    }


def _predict_languages(profiles: LanguageProfiles, texts: pa.Array) -> dict:
    normalized_texts = _normalize_texts(texts)
    batch_ids = np.cumsum(list(map(len, normalized_texts))) // _BATCH_BYTES
    predictions = [
        _find_nearest_language(profiles, ngrams, counts)
        for batch in _iter_slices(
            normalized_texts, np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1))
        )
        for ngrams, counts in _iter_ngram_counts(*_extract_ngrams(batch))
    ]
    return dict(zip(("lang_pred", "score", "margin"), zip(*predictions)))


def _find_nearest_language(
    profiles: LanguageProfiles, ngrams: np.ndarray, counts: np.ndarray
) -> tuple[str, float, float]:
    if not len(ngrams) or not profiles.languages:
        return UNDETERMINED, 0.0, 0.0
    sort_keys = -counts << _NGRAM_BITS | ngrams
    if len(sort_keys) > profiles.size:
        sort_keys.partition(profiles.size)
    doc_profile = np.sort(sort_keys[: profiles.size]) & ((1 << _NGRAM_BITS) - 1)

    ngram_indices = np.searchsorted(profiles.grams, doc_profile)
    doc_ranks = np.flatnonzero(
        profiles.grams.take(ngram_indices, mode="clip") == doc_profile
    )
    language_ranks = profiles.ranks.take(ngram_indices[doc_ranks], axis=0).T.copy()
    distances = np.where(
        language_ranks >= 0, np.abs(language_ranks - doc_ranks), profiles.size
    ).sum(axis=1)
    distances += (len(doc_profile) - len(doc_ranks)) * profiles.size
    scores = (1 - distances / (len(doc_profile) * profiles.size)).tolist()
    second_score, best_score = sorted([0.0, *scores])[-2:]
    return (
        profiles.languages[scores.index(best_score)],
        best_score,
        best_score - second_score,
    )
