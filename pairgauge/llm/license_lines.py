"""Match one-line license references by aligning outward from the license name.

A few inserted words can change every fingerprint of such a short line, so it is located by name
instead. A single different word in the name means a different license, whereas the surrounding
words may vary.
"""

import re
from collections.abc import Iterator, Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pairgauge.llm.license_texts import Template
from pairgauge.llm.words import TokenizedTexts, tokenize_alphanumeric

# Words that can appear inside a name, usually before the version, without changing the license.
_FILLER_WORDS = (
    "license licence version v as published by the Free Software Foundation either"
)
# Insertions allowed on each side of the name: a fixed limit if that side matches completely,
# otherwise a limit per matched word.
_MAX_INSERTIONS = 16
_INSERTIONS_PER_MATCH = 2
_SENTENCE_END = re.compile(r"\w\w[)\"']?[.!?]\s")


class LineTemplate(NamedTuple):
    """A short template, split around the license name.

    ``needed`` is the minimum number of matched words outside the name, and ``room`` is the number
    of insertions allowed on each side.
    """

    before: np.ndarray
    name: np.ndarray
    after: np.ndarray
    needed: float
    room: int


class LineMatch(NamedTuple):
    """A match of ``matched`` template words in word span ``start:end``, with name span ``name``."""

    template: int
    matched: int
    start: int
    end: int
    name: tuple[int, int]


def build_line_template(template: Template) -> LineTemplate:
    """Split a template around its name. Unnamed ones must match fully, with few insertions."""
    words = _hash_words(template.text)
    name = _hash_words(template.name)
    if not len(name):
        return LineTemplate(
            words[:0], words[:1], words[1:], len(words) - 1, len(words) // 2
        )
    for start in range(len(words)):
        if np.array_equal(words[start : start + len(name)], name):
            min_matches = (len(words) - len(name)) / 2
            return LineTemplate(
                words[:start],
                name,
                words[start + len(name) :],
                min_matches,
                _MAX_INSERTIONS,
            )
    raise ValueError(f"{template.name!r} is no part of {template.text!r}")


def find_line_matches(
    line_templates: Mapping[int, LineTemplate],
    texts: pa.Array,
    words: TokenizedTexts,
    word_hashes: np.ndarray,
) -> Iterator[LineMatch]:
    """Yield each line template match in ``texts``, given their ``words`` and ``word_hashes``."""
    padded_hashes = np.append(word_hashes, np.uint64(0))
    is_filler = np.isin(padded_hashes, _hash_words(_FILLER_WORDS))
    spans_by_name = {}
    get_text = cache(lambda row: texts[row].as_py())

    def crosses_sentence_end(first: int, last: int) -> bool:
        return bool(
            _SENTENCE_END.search(
                get_text(words.row[first]), *words.start[[first, last]]
            )
        )

    for template_id, template in line_templates.items():
        if (key := template.name.tobytes()) not in spans_by_name:
            spans_by_name[key] = _find_name_spans(
                template.name, padded_hashes, is_filler, words
            )
        starts, ends = spans_by_name[key]
        if not len(starts):
            continue
        text_starts = words.bounds[words.row[starts]]
        text_ends = words.bounds[words.row[starts] + 1]
        n_before, left_extent = _extend_matches(
            template.before,
            template.room,
            padded_hashes,
            starts - 1,
            -1,
            starts - text_starts,
        )
        n_after, right_extent = _extend_matches(
            template.after, template.room, padded_hashes, ends, 1, text_ends - ends
        )
        candidates = np.column_stack(
            [
                n_before + n_after,
                starts - left_extent,
                starts,
                ends,
                ends + right_extent,
            ]
        )
        for n_context, start, name_start, name_end, end in candidates[
            n_before + n_after >= template.needed
        ].tolist():
            is_contiguous = n_context == name_start - start + end - name_end
            if is_contiguous or not (
                crosses_sentence_end(start, name_start)
                or crosses_sentence_end(name_end - 1, end - 1)
            ):
                yield LineMatch(
                    template_id,
                    len(template.name) + n_context,
                    start,
                    end,
                    (name_start, name_end),
                )


def _hash_words(text: str) -> np.ndarray:
    return tokenize_alphanumeric(pa.array([text])).hashes()


def _find_name_spans(
    name_hashes: np.ndarray,
    word_hashes: np.ndarray,
    is_filler: np.ndarray,
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each occurrence of the name within one text, skipping fillers."""
    starts = np.flatnonzero(word_hashes == name_hashes[0])
    ends = starts + 1
    for word in name_hashes[1:]:
        while (should_skip := is_filler[ends] & (word_hashes[ends] != word)).any():
            ends += should_skip
        is_match = word_hashes[ends] == word
        starts = starts[is_match]
        ends = ends[is_match] + 1
    in_same_text = words.row[starts] == words.row[ends - 1]
    return starts[in_same_text], ends[in_same_text]


def _extend_matches(
    context: np.ndarray,
    max_insertions: int,
    word_hashes: np.ndarray,
    origins: np.ndarray,
    step: int,
    n_remaining: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Match the ``context`` words in order from each origin, moving in the direction of ``step``.

    Return the number of words matched and the number of text words spanned, which is at most
    ``n_remaining``.
    """
    offsets = np.arange(len(context) + max_insertions + 1)[:, None]
    windows = word_hashes.take(origins + step * offsets[:-1], mode="clip")
    match_counts = np.zeros((len(offsets), len(origins)), np.int64)
    for word in context[::step]:
        extended_counts = match_counts[:-1] + (
            (windows == word) & (offsets[:-1] < n_remaining)
        )
        match_counts[1:] = np.maximum.accumulate(
            np.maximum(extended_counts, match_counts[1:])
        )
    match_counts *= (match_counts == len(context)) | (
        offsets - match_counts <= _INSERTIONS_PER_MATCH * match_counts
    )
    return match_counts.max(axis=0), match_counts.argmax(axis=0)
