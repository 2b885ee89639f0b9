"""Quality filters for repetitive text, based on a word-level suffix array.

Suffixes that share a prefix are adjacent in the suffix array and form a longest-common-prefix (LCP)
interval. The innermost interval containing a suffix gives the longest repeat starting there, and
that repeat is maximal unless it can be extended one word to the left. Every other repeat is
contained in a maximal one, so the union of their spans covers all repeated content in a text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairgauge.llm.texts import with_text_metrics
from pairgauge.llm.words import TokenizedTexts, mix64, tokenize_whitespace

_SYMBOLS = "#*$%&|<>"
_WHITESPACE = " \t\n\v\f\r"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    repeat_fraction double, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. Lengths are in words."""

    # Base rules: minimum word count, n-gram size, and maximum percentage of words in repeated n-grams.
    min_words: int = 20
    window: int = 8
    max_window_percent: int = 30
    # Rules for maximal repeats: the fraction of word characters they cover, and their length.
    min_repeat: int = 5
    max_repeat_fraction: float = 0.25
    max_longest_repeat: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag to each document, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. The metrics are ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words in repeated n-grams) and, for maximal repeats, ``repeat_spans`` (their
    union, in code points), ``repeat_fraction`` and ``longest_repeat``. Occurrences may overlap, and
    the first occurrence also counts. ``base_failed`` flags documents that violate a base rule.

    Null or empty texts have zero-valued metrics and fail the minimum word count. A metric exactly
    at its threshold passes. Texts are never truncated, and each row is evaluated independently,
    including duplicates. Existing columns with the output names are overwritten.
    """
    word_count = F.col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * word_count
    )
    within_limits = (F.col("repeat_fraction") <= rules.max_repeat_fraction) & (
        F.col("longest_repeat") <= rules.max_longest_repeat
    )
    docs_with_metrics = with_text_metrics(
        docs, partial(_measure, rules), _METRICS_SCHEMA
    )
    return docs_with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order, using prefix doubling on tied suffixes only."""
    size = len(symbols)
    suffix_array = np.arange(size)
    tied_indices = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    keys, prefix_length = symbols, 1
    while len(tied_indices):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied_indices][sort_order]
        keys = keys[sort_order]
        suffix_array[tied_indices] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied_indices + 1, 0)
        )
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes] * (size + 1)
            + rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence not contained in a longer one."""
    suffix_array = build_suffix_array(symbols)
    lcp = _build_lcp_array(symbols, suffix_array, min_length)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    starts = np.flatnonzero(
        (repeat_lengths >= min_length) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def _build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, min_length: int
) -> np.ndarray:
    """Build the LCP array (Kasai's algorithm), with 0 at both ends and for values below ``min_length``."""
    size = len(symbols)
    ranks = (
        np.flatnonzero(
            np.maximum(suffix_array[1:], suffix_array[:-1]) + min_length <= size
        )
        + 1
    )
    for offset in range(min_length):
        ranks = ranks[
            symbols[suffix_array[ranks] + offset]
            == symbols[suffix_array[ranks - 1] + offset]
        ]
    ranks = ranks[np.argsort(suffix_array[ranks])]

    values = memoryview(symbols)
    lengths = []
    match_end = 0
    for start, prev_start in zip(
        suffix_array[ranks].tolist(), suffix_array[ranks - 1].tolist()
    ):
        length = max(match_end - start, min_length)
        max_length = size - max(start, prev_start)
        while (
            length < max_length
            and values[start + length] == values[prev_start + length]
        ):
            length += 1
        lengths.append(length)
        match_end = start + length
    lcp = np.zeros(size + 1, np.int64)
    lcp[ranks] = lengths
    return lcp


def _measure(rules: RepetitionRules, texts: pa.Array) -> dict:
    words = tokenize_whitespace(texts)
    strings = texts.to_pylist()
    # Salt word hashes by row so one suffix array serves the whole batch without cross-text matches.
    symbols = words.hashes() ^ mix64(words.row.astype(np.uint64))
    starts, lengths = find_maximal_repeats(symbols, min(rules.min_repeat, rules.window))

    def build_repeat_mask(min_length: int) -> np.ndarray:
        repeat_ends = np.zeros(len(symbols), np.int64)
        repeat_ends[starts] = np.where(lengths >= min_length, starts + lengths, 0)
        return np.maximum.accumulate(repeat_ends) > np.arange(len(symbols))

    repeat_mask = build_repeat_mask(rules.min_repeat)
    word_chars = words.per_text(words.length)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat,
        words.row[starts],
        np.where(lengths >= rules.min_repeat, lengths, 0),
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": word_chars,
        "n_symbols": [sum(map(text.count, _SYMBOLS)) for text in strings],
        "n_dup_lines": [_count_duplicate_lines(text) for text in strings],
        "n_repeat_words": words.per_text(build_repeat_mask(rules.window)),
        "repeat_fraction": words.per_text(words.length * repeat_mask)
        / np.maximum(word_chars, 1),
        "longest_repeat": longest_repeat,
        "repeat_spans": _word_runs_to_spans(words, repeat_mask),
    }


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITESPACE)]
    return len(lines) - len(set(lines))


def _word_runs_to_spans(words: TokenizedTexts, mask: np.ndarray) -> pa.Array:
    """Convert runs of words selected by ``mask`` to code point spans for each text."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1] & (words.row[1:] == words.row[:-1])
    first = np.flatnonzero(mask & ~continues_run[:-1])
    last = np.flatnonzero(mask & ~continues_run[1:])
    spans = pa.StructArray.from_arrays(
        [words.start[first], words.start[last] + words.length[last]], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(first, words.bounds), spans)
