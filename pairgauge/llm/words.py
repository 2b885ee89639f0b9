"""Tokenize a batch of texts into flat NumPy arrays and hash the tokens."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class TokenizedTexts:
    """Ordered tokens for a batch of texts. Text ``i`` has tokens ``bounds[i]:bounds[i + 1]``.

    ``row`` is the index of each token's source text. ``start`` and ``length`` give its span in
    that text, in code points. ``codes`` holds the code points of all tokens, without separators.
    """

    codes: np.ndarray
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    bounds: np.ndarray

    def offsets(self) -> np.ndarray:
        """Return the start offset of each token in ``codes``."""
        return np.cumsum(self.length) - self.length

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first ``prefix`` characters."""
        offsets = self.offsets()
        weights = random_odd_multipliers(self.length.max(initial=0))
        if prefix is not None:
            weights[prefix:] = 0
        char_positions = np.arange(len(self.codes)) - np.repeat(offsets, self.length)
        return mix64(np.add.reduceat(self.codes * weights[char_positions], offsets))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer values for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.bounds])


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    return _tokenize(
        texts, lambda codes: (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens."""
    # Arrow lowercases code points one-to-one, so the offsets stay valid for the original text.
    return _tokenize(pc.utf8_lower(texts), _is_alphanumeric)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def random_odd_multipliers(count: int) -> np.ndarray:
    """Return the first ``count`` odd 64-bit multipliers of a fixed pseudorandom sequence."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        | 1
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _is_alphanumeric(codes: np.ndarray) -> np.ndarray:
    mask = (codes - ord("a") < 26) | (codes - ord("0") < 10)
    non_ascii = np.flatnonzero(codes > 0x7F)
    mask[non_ascii] = np.strings.isalnum(codes[non_ascii].view("U1"))
    return mask


def _tokenize(
    texts: pa.Array, is_token_char: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    strings = texts.to_pylist()
    codes = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32)
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in strings)])
    token_mask = is_token_char(codes)
    transitions = np.flatnonzero(token_mask[1:] != token_mask[:-1]) + 1
    start, end = transitions[::2], transitions[1::2]
    bounds = np.searchsorted(start, text_offsets)
    row = np.repeat(np.arange(len(strings)), np.diff(bounds))
    return TokenizedTexts(
        codes[token_mask], row, start - text_offsets[row], end - start, bounds
    )
