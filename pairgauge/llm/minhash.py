"""Word n-gram sets, MinHash LSH bands and exact Jaccard similarities for texts."""

from dataclasses import dataclass
from hashlib import blake2b
from math import ceil, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairgauge.llm.words import (
    random_odd_multipliers,
    ranges,
    mix64,
    tokenize_whitespace,
)

# The number of incidence matrix cells multiplied per batch.
_MAX_BATCH_CELLS = 1 << 21


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Match criteria and candidate search settings for the Jaccard similarity join."""

    width: int = 5
    threshold: float = 0.8
    # The probability of finding a pair exactly at the threshold; higher for more similar pairs.
    recall: float = 0.9999
    max_hashes: int = 128
    # The number of short texts in a block.
    block_size: int = 128


@dataclass(frozen=True)
class LshBanding:
    """Two sets become candidates if all ``rows`` MinHash values agree in one of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> LshBanding:
    """Return the most selective banding within ``max_hashes`` with ``recall`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("banding needs 0 < threshold <= 1 and 0 < recall < 1")
    for rows in range(max_hashes, 0, -1):
        if LshBanding(max_hashes // rows, rows).recall(threshold) >= recall:
            bands = (
                1
                if threshold == 1
                else ceil(log1p(-recall) / log1p(-(threshold**rows)))
            )
            return LshBanding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes are too few for a recall of {recall} at {threshold}"
    )


def build_ngram_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct word n-grams as sorted 64-bit hashes.

    A text with fewer than ``width`` words is treated as a single n-gram.
    """
    words = tokenize_whitespace(pc.utf8_lower(texts))
    # Zero padding between texts completes the n-gram of a short text.
    padded = np.zeros(len(words.row) + len(texts) * width, np.uint64)
    padded[np.arange(len(words.row)) + words.row * width] = words.hashes()
    counts = np.maximum(np.diff(words.bounds) - width + 1, 1)
    starts = ranges(words.bounds[:-1] + np.arange(len(texts)) * width, counts)
    hashes = mix64(
        sum(
            padded[starts + offset] * multiplier
            for offset, multiplier in enumerate(random_odd_multipliers(width))
        )
    )
    sorted_ngrams = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    return [
        ngrams[np.concatenate([[True], ngrams[1:] != ngrams[:-1]])]
        for ngrams in sorted_ngrams
    ]


def signatures(width: int, banding: LshBanding, texts: pa.Array) -> dict:
    """Compute the ``digest``, ``n_grams`` and per-band ``buckets`` of each text's n-gram set."""
    ngram_sets = build_ngram_sets(texts, width)
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    starts = np.cumsum(sizes) - sizes
    hashes = np.concatenate(ngram_sets).astype(np.uint32)
    buckets = np.zeros((banding.bands, len(ngram_sets)), np.uint64)
    for hash_idx, multiplier in enumerate(
        random_odd_multipliers(banding.bands * banding.rows)
    ):
        minhashes = np.minimum.reduceat(hashes * multiplier.astype(np.uint32), starts)
        buckets[hash_idx // banding.rows] += mix64(minhashes + multiplier)
    return {
        "digest": [blake2b(ngrams, digest_size=16).digest() for ngrams in ngram_sets],
        "n_grams": sizes,
        "buckets": list(buckets.view(np.int64).T.copy()),
    }


def jaccard_similarities(
    left: list[np.ndarray], right: list[np.ndarray] | None = None
) -> np.ndarray:
    """Compute pairwise Jaccard similarities between ``left`` and ``right`` (default: ``left``)."""
    ngram_sets = left + (right or [])
    right_slice = slice(0 if right is None else len(left), None)
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    hashes = np.concatenate(ngram_sets)
    order = np.argsort(hashes)
    set_ids = np.repeat(np.arange(len(ngram_sets)), sizes)[order]
    hashes = hashes[order]

    # An n-gram unique to one set is in no intersection, so omit it from the incidence matrix.
    is_duplicate = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    column_ids = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    n_columns = column_ids.max(initial=-1) + 1
    batch_size = _MAX_BATCH_CELLS // len(ngram_sets) + 1

    intersection_sizes = np.zeros((len(left), len(sizes[right_slice])))
    for batch_start in range(0, n_columns, batch_size):
        cells = slice(
            *np.searchsorted(column_ids, [batch_start, batch_start + batch_size])
        )
        incidence = np.zeros(
            (len(ngram_sets), min(batch_size, n_columns - batch_start)), np.float32
        )
        incidence[set_ids[cells], column_ids[cells] - batch_start] = 1
        intersection_sizes += incidence[: len(left)] @ incidence[right_slice].T
    if right is None:
        np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes / (
        sizes[: len(left), None] + sizes[right_slice] - intersection_sizes
    )
