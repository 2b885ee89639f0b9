"""Detect license texts and notices in documents.

The alphanumeric characters of each template are winnowed to fingerprints (Schleimer, Wilkerson and
Aiken, "Winnowing: local algorithms for document fingerprinting"), and an inverted index maps each
fingerprint to its template and starting word. Documents are fingerprinted the same way. Hits of one
template with a similar position and diagonal (text position minus template position) form a
candidate, and a banded local alignment of the words determines which segment of the template is
present. Segments that are in order in both the template and the text are chained, regardless of
the gap between them. All candidates for a template in a batch of texts are aligned together, since
nearly every source code file starts with a license. One-line references are aligned outward from
the license name, in ``license_lines``.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pairgauge.llm.license_lines import (
    LineTemplate,
    build_line_template,
    find_line_matches,
)
from pairgauge.llm.license_texts import Template, build_standard_templates
from pairgauge.llm.texts import with_text_metrics
from pairgauge.llm.words import (
    TokenizedTexts,
    tokenize_alphanumeric,
    random_odd_multipliers,
    ranges,
)

# The templates are sent to every task, so their total length is limited.
MAX_TEMPLATE_CHARACTERS = 8 << 20

# Two texts that share a run of _NGRAM_LENGTH + _WINNOW_WINDOW - 1 alphanumeric characters are
# guaranteed to share a fingerprint.
_NGRAM_LENGTH = 10
_WINNOW_WINDOW = 8
# Maximum distance, in words, between an alignment and the diagonals of its hits.
_ALIGNMENT_BAND = 16
# Templates with fewer words than this are treated as one-line references.
_SHORT_TEMPLATE_WORDS = 20
_MATCH, _MISMATCH, _GAP = 2, -1, -1
# Chaining costs as much as the longest gap in a band, to keep distant boilerplate out of a match.
_CHAIN_PENALTY = _ALIGNMENT_BAND * _GAP
# Any 33 consecutive letters yield this many hits, and are too short to offset the chain penalty.
_MIN_SEGMENT_HITS = 3

_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: long, end: long>>"
)


class AlignmentBands(NamedTuple):
    """Regions to align: text words ``start:end``, on diagonals from ``low`` to ``high``."""

    low: np.ndarray
    high: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Alignments(NamedTuple):
    """The best local alignment in each band.

    Template words ``first:last`` align to text words ``start:end``, with ``matched`` equal words.
    """

    score: np.ndarray
    matched: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    last: np.ndarray


class _AlignedSegment(NamedTuple):
    """A single entry of ``Alignments``."""

    score: int
    matched: int
    start: int
    end: int
    first: int
    last: int


class _FingerprintHits(NamedTuple):
    """Matched fingerprints and their word positions in the template (``word``) and batch (``at``)."""

    fingerprint: np.ndarray
    word: np.ndarray
    at: np.ndarray


@dataclass(frozen=True)
class _TemplateIndex:
    """Inverted index from fingerprints to template positions.

    Fingerprint ``i`` maps to the (template, word) rows ``bounds[i]:bounds[i + 1]`` of ``postings``.
    The list fields have one entry per template.
    """

    postings: np.ndarray
    bounds: np.ndarray
    fingerprints: pa.Array
    licenses: list[str]
    words: list[np.ndarray]
    needed_hits: list[float]
    lines: dict[int, LineTemplate]
    min_coverage: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Add a ``licenses`` array of (``license``, ``coverage``, ``start``, ``end``), sorted by start.

    Coverage is the fraction of a template's words that the alignment matches, and spans are in code
    points. Case, punctuation and layout are ignored. Templates default to those of common licenses.
    Overlapping matches are resolved by alignment score, then coverage, then template order. A match
    may contain inserted passages of any length. No shuffle is required.

    A template under 20 words must also match its full ``name`` and half of its other words, or all
    of them if it has no name. Words may be inserted between those, within a single sentence.

    A null or empty text has no licenses. Texts are never truncated, and each row is scanned
    independently, including duplicates. An existing ``licenses`` column is overwritten.
    """
    index = _build_template_index(
        build_standard_templates() if templates is None else templates, min_coverage
    )
    return with_text_metrics(
        docs, partial(_scan_texts, index), f"licenses {_MATCHES_SCHEMA}"
    )


def winnow(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and values of the character n-gram hashes that are a window minimum."""
    n_ngrams = len(codes) - _NGRAM_LENGTH + 1
    n_windows = n_ngrams - _WINNOW_WINDOW + 1
    if n_windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    hashes = np.zeros(n_ngrams, np.uint32)
    for offset, multiplier in enumerate(
        random_odd_multipliers(_NGRAM_LENGTH).astype(np.uint32)
    ):
        hashes += codes[offset : offset + n_ngrams] * multiplier
    minima = hashes[:n_windows].copy()
    for offset in range(1, _WINNOW_WINDOW):
        np.minimum(minima, hashes[offset : offset + n_windows], out=minima)
    is_fingerprint = np.zeros(n_ngrams, bool)
    for offset in range(_WINNOW_WINDOW):
        is_fingerprint[offset : offset + n_windows] |= (
            hashes[offset : offset + n_windows] == minima
        )
    positions = np.flatnonzero(is_fingerprint)
    return positions, hashes[positions]


def align(
    template_hashes: np.ndarray, word_hashes: np.ndarray, bands: AlignmentBands
) -> Alignments:
    """Compute the best local alignment of the template words to the text words in each band."""
    width = (bands.high - bands.low).max() + 1
    text_pos = bands.low + np.arange(len(template_hashes) + width)[:, None]
    in_text = (bands.start <= text_pos) & (text_pos < bands.end)
    windows = np.zeros(text_pos.shape, word_hashes.dtype)
    windows[in_text] = word_hashes[text_pos[in_text]]

    # Each DP cell is 0 or packs its score, match count, start and first diagonal into one
    # mixed-radix integer.
    match_unit = len(text_pos) * int(width)
    score_unit = match_unit * (len(template_hashes) + 1)
    if score_unit * (_MATCH * len(template_hashes) + int(width)) >= 1 << 63:
        raise ValueError("a template is too long to align; scan for it in parts")
    diagonal = np.arange(width)[:, None]
    in_band = diagonal <= bands.high - bands.low
    gap_penalties = diagonal * _GAP * score_unit
    cells = np.zeros((width + 1, len(bands.low)), np.int64)
    best, text_end, template_end = np.zeros((3, len(bands.low)), np.int64)
    for pos, word in enumerate(template_hashes):
        is_match = (windows[pos : pos + width] == word) & in_text[pos : pos + width]
        gain = np.where(
            is_match, _MATCH * score_unit + match_unit, _MISMATCH * score_unit
        )
        diagonal_scores = (
            np.maximum(cells[:-1], (pos + diagonal) * width + diagonal) + gain
        )
        scores = np.maximum(diagonal_scores, cells[1:] + _GAP * score_unit)
        scores = np.maximum.accumulate(scores - gap_penalties) + gap_penalties
        cells[:-1] = scores * (in_band & (scores >= score_unit))

        improved = np.flatnonzero(cells.max(axis=0) // score_unit > best // score_unit)
        best_diagonal = cells[:, improved].argmax(axis=0)
        best[improved], text_end[improved], template_end[improved] = (
            cells[best_diagonal, improved],
            pos + best_diagonal + 1,
            pos + 1,
        )
    n_matched, origin = np.divmod(best % score_unit, match_unit)
    text_start, start_diagonal = np.divmod(origin, width)
    span = bands.low + text_start, bands.low + text_end
    return Alignments(
        best // score_unit, n_matched, *span, text_start - start_diagonal, template_end
    )


def _build_template_index(
    templates: Sequence[Template], min_coverage: float
) -> _TemplateIndex:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "the templates are too long to send to every task; scan for them in parts"
        )
    postings = [np.zeros((0, 3), np.int64)]
    template_hashes = []
    min_hits = []
    line_templates = {}
    for template_id, template in enumerate(templates):
        words = tokenize_alphanumeric(pa.array([template.text]))
        offsets, fingerprints = winnow(words.codes)
        if not len(offsets):
            raise ValueError(
                f"{template.text!r} has fewer than {_NGRAM_LENGTH + _WINNOW_WINDOW - 1} letters"
            )
        if len(words.row) < _SHORT_TEMPLATE_WORDS:
            line_templates[template_id] = build_line_template(template)
        else:
            template_ids = np.full(len(offsets), template_id)
            postings.append(
                np.column_stack(
                    [
                        fingerprints,
                        template_ids,
                        _offsets_to_word_indices(words, offsets),
                    ]
                )
            )
        template_hashes.append(words.hashes())
        # An n-gram spans about three words, and only matches if all of them do.
        min_hits.append(min_coverage**3 / 2 * len(set(fingerprints.tolist())))
    licenses = [template.license for template in templates]
    postings = np.unique(np.concatenate(postings), axis=0)
    distinct_fingerprints, posting_starts = np.unique(postings[:, 0], return_index=True)
    inverted_index = (
        postings[:, 1:],
        np.append(posting_starts, len(postings)),
        pa.array(distinct_fingerprints, pa.uint32()),
    )
    return _TemplateIndex(
        *inverted_index,
        licenses,
        template_hashes,
        min_hits,
        line_templates,
        min_coverage,
    )


def _offsets_to_word_indices(words: TokenizedTexts, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets(), offsets, "right") - 1


def _scan_texts(index: _TemplateIndex, texts: pa.Array) -> dict:
    words = tokenize_alphanumeric(texts)
    word_hashes, candidates = words.hashes(), []
    for template_id, hits in _find_hits_by_template(index, words):
        template_hashes = index.words[template_id]
        for segments in _align_segments_by_text(
            template_hashes, words, word_hashes, hits, index.needed_hits[template_id]
        ):
            # A chain claims only its segments, since the text between them may be another license.
            candidates += [
                (
                    score,
                    n_matched / len(template_hashes),
                    -template_id,
                    spans[0][0],
                    spans[-1][1],
                    spans,
                )
                for score, n_matched, spans in _chain_segments(segments)
            ]
    # A line match claims only its name, since the same sentence may also name another license.
    for template_id, n_matched, start, end, name_span in find_line_matches(
        index.lines, texts, words, word_hashes
    ):
        coverage = n_matched / len(index.words[template_id])
        candidates.append(
            (_MATCH * n_matched, coverage, -template_id, start, end, [name_span])
        )

    # Where candidates mostly overlap, keep the highest-scoring one.
    is_claimed = np.zeros(len(words.row), bool)
    matches = [[] for _ in range(len(texts))]
    for _, coverage, template_id, start, end, candidate_spans in sorted(
        candidates, reverse=True
    ):
        if coverage >= index.min_coverage and _try_claim_spans(
            is_claimed, candidate_spans
        ):
            char_span = int(words.start[start]), int(
                words.start[end - 1] + words.length[end - 1]
            )
            matches[words.row[start]].append(
                (index.licenses[-template_id], coverage, *char_span)
            )
    return {
        "licenses": [
            sorted(text_matches, key=lambda match: match[2:])
            for text_matches in matches
        ]
    }


def _try_claim_spans(is_claimed: np.ndarray, spans: list[tuple[int, int]]) -> bool:
    """Claim the spans if most of their words are unclaimed, and return whether that succeeded."""
    if (
        sum(
            end - start - 2 * np.count_nonzero(is_claimed[start:end])
            for start, end in spans
        )
        <= 0
    ):
        return False
    for start, end in spans:
        is_claimed[start:end] = True
    return True


def _find_hits_by_template(
    index: _TemplateIndex, words: TokenizedTexts
) -> Iterator[tuple[int, _FingerprintHits]]:
    # Winnowing the concatenated texts can only add fingerprints, at the text boundaries.
    offsets, fingerprints = winnow(words.codes)
    entries = pc.index_in(fingerprints, index.fingerprints).fill_null(-1).to_numpy()
    offsets = offsets[entries >= 0]
    entries = entries[entries >= 0]
    counts = index.bounds[entries + 1] - index.bounds[entries]
    template_ids, template_pos = index.postings[ranges(index.bounds[entries], counts)].T
    fingerprint_ids = np.repeat(entries, counts)
    text_pos = np.repeat(_offsets_to_word_indices(words, offsets), counts)
    for template_id in np.flatnonzero(np.bincount(template_ids)).tolist():
        hit_indices = np.flatnonzero(template_ids == template_id)
        hit_indices = hit_indices[
            _count_distinct_fingerprints(
                words.row[text_pos[hit_indices]], fingerprint_ids[hit_indices]
            )
            >= index.needed_hits[template_id]
        ]
        if len(hit_indices):
            yield template_id, _FingerprintHits(
                fingerprint_ids[hit_indices],
                template_pos[hit_indices],
                text_pos[hit_indices],
            )


def _count_distinct_fingerprints(
    group_ids: np.ndarray, fingerprint_ids: np.ndarray
) -> np.ndarray:
    """Return the number of distinct fingerprints in each hit's group."""
    return np.bincount(
        np.unique_counts(group_ids << 32 | fingerprint_ids).values >> 32
    )[group_ids]


def _split_groups_at_gaps(
    group_ids: np.ndarray, values: np.ndarray, max_gap: int
) -> np.ndarray:
    """Split groups where sorted values are over ``max_gap`` apart, and return zero-based IDs."""
    order = np.lexsort((values, group_ids))
    subgroup_ids = np.zeros(len(order), np.int64)
    subgroup_ids[order[1:]] = np.cumsum(
        (np.diff(group_ids[order]) > 0) | (np.diff(values[order]) > max_gap)
    )
    return subgroup_ids


def _group_min_max(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum value of each group."""
    minima, maxima = (
        np.full(group_ids.max() + 1, bound) for bound in (values.max(), values.min())
    )
    np.minimum.at(minima, group_ids, values)
    np.maximum.at(maxima, group_ids, values)
    return minima, maxima


def _find_candidate_hits(
    words: TokenizedTexts, hits: _FingerprintHits, min_hits: float, template_length: int
) -> tuple[np.ndarray, _FingerprintHits]:
    """Group hits into candidate segments, and return the group IDs and the retained hits."""
    # A phrase repeated in the template also hits other diagonals, nested in the longer true run.
    run_ids = _split_groups_at_gaps(
        _split_groups_at_gaps(words.row[hits.at], hits.at - hits.word, 0),
        hits.at,
        _ALIGNMENT_BAND,
    )
    starts, ends = _group_min_max(run_ids, hits.at)
    max_end_before, max_end_at = np.full((2, len(words.row) + 1), -1)
    np.maximum.at(max_end_at, starts, ends)
    max_end_before[1:] = np.maximum.accumulate(max_end_at)[:-1]
    is_outermost = (max_end_before[starts] < ends) & (max_end_at[starts] == ends)
    fingerprint_ids, template_pos, text_pos = (
        column[is_outermost[run_ids]] for column in hits
    )

    rows = words.row[text_pos]
    diagonals = text_pos - template_pos
    group_ids = _split_groups_at_gaps(rows, diagonals, _ALIGNMENT_BAND)
    # Split a run at each multiple of the template length, where another copy could begin.
    group_ids = _split_groups_at_gaps(
        group_ids,
        (diagonals - _group_min_max(group_ids, diagonals)[0][group_ids])
        // template_length,
        0,
    )
    group_ids = _split_groups_at_gaps(
        _split_groups_at_gaps(group_ids, text_pos, 2 * _ALIGNMENT_BAND),
        diagonals,
        _ALIGNMENT_BAND,
    )
    hit_indices = np.flatnonzero(
        _count_distinct_fingerprints(group_ids, fingerprint_ids)
        >= min(_MIN_SEGMENT_HITS, min_hits)
    )
    return _split_groups_at_gaps(
        group_ids[hit_indices], group_ids[hit_indices], 0
    ), _FingerprintHits(
        fingerprint_ids[hit_indices], template_pos[hit_indices], text_pos[hit_indices]
    )


def _align_segments_by_text(
    template_hashes: np.ndarray,
    words: TokenizedTexts,
    word_hashes: np.ndarray,
    hits: _FingerprintHits,
    min_hits: float,
) -> list[list[_AlignedSegment]]:
    """Return a template's local alignments for each text that has any, sorted by position."""
    group_ids, hits = _find_candidate_hits(words, hits, min_hits, len(template_hashes))
    if not len(group_ids):
        return []
    (min_diagonal, max_diagonal), (first_hit, last_hit) = _group_min_max(
        group_ids, hits.at - hits.word
    ), _group_min_max(group_ids, hits.word)
    rows = words.row[_group_min_max(group_ids, hits.at)[0]]
    bands = np.array(
        [
            min_diagonal - _ALIGNMENT_BAND,
            max_diagonal + _ALIGNMENT_BAND,
            words.bounds[rows],
            words.bounds[rows + 1],
        ]
    )

    # Align each candidate to a window of the template around its hits, and double the window
    # whenever the alignment comes close to one of its edges.
    window_sizes = 2 ** np.ceil(
        np.log2(last_hit - first_hit + 3 * _ALIGNMENT_BAND)
    ).astype(np.int64)
    segments = []
    while window_sizes.any():
        window_sizes = np.minimum(window_sizes, len(template_hashes))
        size = window_sizes[window_sizes > 0].min()
        active = np.flatnonzero(window_sizes == size)
        offset = ((first_hit + last_hit - size)[active] // 2).clip(
            0, len(template_hashes) - size
        )
        windows = template_hashes[offset + np.arange(size)[:, None]]
        alignments = align(
            windows,
            word_hashes,
            AlignmentBands(*(bands[:2, active] + offset), *bands[2:, active]),
        )
        needs_retry = (alignments.first < _ALIGNMENT_BAND) & (offset > 0)
        needs_retry |= (alignments.last > size - _ALIGNMENT_BAND) & (
            offset + size < len(template_hashes)
        )
        needs_retry &= alignments.score > 0
        alignments = alignments._replace(
            first=alignments.first + offset, last=alignments.last + offset
        )
        segments += np.column_stack(alignments)[
            ~needs_retry & (alignments.score > 0)
        ].tolist()
        window_sizes[active] = 2 * size * needs_retry

    is_claimed = np.zeros(len(word_hashes), bool)
    segments_by_text = defaultdict(list)
    for segment in map(_AlignedSegment._make, sorted(segments, reverse=True)):
        if _try_claim_spans(is_claimed, [(segment.start, segment.end)]):
            segments_by_text[words.row[segment.start]].append(segment)
    return [
        sorted(text_segments, key=lambda segment: segment.start)
        for text_segments in segments_by_text.values()
    ]


def _chain_segments(
    segments: list[_AlignedSegment],
) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Chain one text's segments and yield each chain's score, match count and spans, best first."""
    totals, predecessors = [], []
    for idx, segment in enumerate(segments):
        # Skipping a segment costs its score, which keeps copies of a license in separate chains.
        total = (segment.score, segment.matched)
        predecessor = None
        gain = segment.score + _CHAIN_PENALTY
        for prev_idx in reversed(range(idx)):
            if gain <= 0:
                break
            prev_segment, (score, n_matched) = segments[prev_idx], totals[prev_idx]
            overlap = max(
                prev_segment.last - segment.first, prev_segment.end - segment.start, 0
            )
            chained_total = (
                score + gain - _MATCH * overlap,
                n_matched + segment.matched - overlap,
            )
            if (
                2 * overlap < min(segment.matched, prev_segment.matched)
                and chained_total[0] > total[0]
            ):
                total, predecessor = chained_total, prev_idx
            gain -= max(prev_segment.score + _CHAIN_PENALTY, 0)
        totals.append(total)
        predecessors.append(predecessor)

    unassigned = set(range(len(segments)))
    for last_idx in sorted(unassigned, key=totals.__getitem__, reverse=True):
        chain, idx = [], last_idx
        while idx in unassigned:
            unassigned.remove(idx)
            chain.insert(0, idx)
            idx = predecessors[idx]
        if chain:
            score, n_matched = (
                totals[last_idx][field]
                - totals[chain[0]][field]
                + segments[chain[0]][field]
                for field in (0, 1)
            )
            yield score, n_matched, [
                (segments[idx].start, segments[idx].end) for idx in chain
            ]
